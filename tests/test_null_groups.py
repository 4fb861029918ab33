"""Rows with a null key keep their place in groups."""

from __future__ import annotations

import datetime as dt

from storelens.operators.ranking import top_per_group
from storelens.plans.web import products


def test_best_rows_of_the_null_group_stay(spark):
    rows = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), (None, 3, 2), (None, 4, 2), (None, 5, 1)],
                                 "artist string, fan int, bought int")
    got = {tuple(r) for r in top_per_group(rows, ["artist"], "bought").collect()}
    assert got == {("a", 2, 7), (None, 3, 2), (None, 4, 2)}


def test_click_paths_count_visits_that_skip_the_product_list(spark):
    day = dt.datetime(2012, 12, 1)
    views = [(1, 1, "/products"), (2, 1, "/the-woolly-walrus"), (3, 2, "/the-woolly-walrus"), (4, 3, "/products"),
             (4, 3, "/products"), (5, 4, None)]
    pageviews = spark.createDataFrame(
        [(i, day, session, url) for i, session, url in views],
        "website_pageview_id long, created_at timestamp_ntz, website_session_id long, pageview_url string")
    row = products.product_pathing(pageviews).first()
    assert (row.sessions, row.w_next_pg, row.to_p1, row.to_p2) == (2, 2, 2, 0)
