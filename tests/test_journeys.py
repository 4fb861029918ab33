"""Page moves, funnels and cohorts on small made-up visits, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storelens.operators.web import paid_search
from storelens.plans.web import journeys, traffic, visitors

SESSIONS = ("website_session_id long, created_at timestamp_ntz, user_id long, is_repeat_session int, "
            "utm_source string, utm_campaign string, device_type string")


def visit(i, day, user, repeat, source="gsearch", campaign="nonbrand", device="desktop"):
    return i, dt.datetime.fromisoformat(day), user, repeat, source, campaign, device


def test_moves_follow_ids_and_cross_slices(spark):
    views = [(1, 7, "/a?x=1"), (2, 7, None), (2, 7, None), (3, 7, "/a"), (4, 8, "/b"), (5, 7, "/a")]
    views += [(i, 9, "/hot") for i in range(10, 2010)]  # one session with nearly all views
    df = spark.createDataFrame(views, "website_pageview_id long, website_session_id long, pageview_url string")
    got = {(r.page, r.next_page): (r.moves, r.share) for r in journeys.page_transitions(df).collect()}
    assert got == {("/a", None): (1, 1 / 3), (None, "/a"): (1, 1.0), ("/a", "/a"): (1, 1 / 3), ("/a", "(exit)"): (1, 1 / 3),
                   ("/b", "(exit)"): (1, 1.0), ("/hot", "/hot"): (1999, 1999 / 2000), ("/hot", "(exit)"): (1, 1 / 2000)}


def test_funnel_of_chosen_traffic(spark):
    sessions = spark.createDataFrame([
        visit(1, "2014-01-01", 1, 0), visit(1, "2014-01-01", 1, 0), visit(2, "2014-01-01", 2, 0, None, None),
        visit(3, "2014-01-01", 3, 0, device="mobile")], SESSIONS)
    views = spark.createDataFrame([(1, 1, "/billing-2"), (2, 1, "/cart"), (3, 3, "/thank-you-for-your-order"), (4, 99, "/cart")],
                                  "website_pageview_id long, website_session_id long, pageview_url string")
    rows = {r.utm_source: r[2:] for r in journeys.campaign_funnels(sessions, views).collect()}
    assert rows == {"gsearch": (2, 0, 0, 1, 0, 1, 1, 0.5), None: (1, 0, 0, 0, 0, 0, 0, 0.0)}
    mobile, = journeys.campaign_funnels(sessions, views, F.col("device_type") == "mobile").collect()
    assert mobile[2:] == (1, 0, 0, 0, 0, 0, 1, 1.0)


def test_conversion_of_another_source(spark):
    sessions = spark.createDataFrame([visit(1, "2012-04-01", 1, 0), visit(2, "2012-04-01", 2, 0, "bsearch"),
                                      visit(3, "2012-04-02", 3, 0, "bsearch")], SESSIONS)
    orders = spark.createDataFrame([(1, 2, None, 1, 1)], "order_id long, website_session_id long, price_usd decimal(12,2), "
                                   "items_purchased int, primary_product_id int")
    assert traffic.session_conversion(sessions, orders, where=paid_search("bsearch")).first()[:] == (2, 1, 0.5)
    assert traffic.session_conversion(sessions, orders).first()[:] == (1, 0, 0.0)


def test_cohorts(spark):
    sessions = spark.createDataFrame([
        visit(1, "2013-12-31", 1, 0), visit(2, "2014-02-01", 1, 1), visit(3, "2014-02-02", 1, 0), visit(4, "2013-12-05", 2, 0),
        visit(5, "2013-12-05", 3, 1), visit(6, "2014-01-05", 3, 0), visit(7, "2014-01-05", None, 0)], SESSIONS)
    orders = spark.createDataFrame(
        [(1, 1, 10.0), (2, 3, 5.0), (2, 3, 5.0), (3, 2, None), (4, 6, 9.0)], "order_id long, website_session_id long, price double"
    ).select("order_id", "website_session_id", F.col("price").cast("decimal(12,2)").alias("price_usd"),
             F.lit(1).alias("items_purchased"))
    rows = [tuple(r) for r in visitors.visitor_cohort_value(sessions, orders).orderBy("months_since").collect()]
    december = dt.date(2013, 12, 1)
    assert rows == [(december, 0, 2, 2, 1, 10, 5.0), (december, 2, 2, 1, 2, 5, 7.5)]
