"""Streams over two feeds: whole results, also when the feeds arrive in parts and the stream stops in between."""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck_for, duck_rows, spark_rows
from storelens.jobs import streams
from storelens.streaming import carts, refund_matches

CASES = [(streams.abandoned_carts_stream, carts.ABANDONED_CARTS_SQL, ("website_pageviews", "web_orders")),
         (streams.refund_match_stream, refund_matches.REFUND_MATCH_SQL, ("order_item_refunds", "order_items"))]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[job.__name__ for job, _, _ in CASES])
def test_feeds_in_parts_give_the_whole_result(spark, odd, scratch, job, sql, tables):
    expected = duck_rows(duck_for(odd), sql)
    assert expected and diff(spark_rows(job(spark, odd)), expected) == ""
    sources = {table: f"{scratch}/{table}/*" for table in tables}
    # First a part of the first feed alone, then the rest of both.
    for part in range(2):
        for i, table in enumerate(tables):
            rows = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
            key = rows.columns[0]
            chosen = rows.where(f"{key} % 3 = 0") if part == 0 else rows.where(f"{key} % 3 <> 0")
            if i == 1:
                chosen = rows.limit(0) if part == 0 else rows
            chosen.coalesce(1).write.parquet(f"{scratch}/{table}/{part}")
        got = spark_rows(job(spark, odd, target=f"{scratch}/out", sources=sources))
        assert part == 1 or diff(got, expected) != ""
    assert diff(got, expected) == ""


def test_refunds_without_a_sale_are_set_aside(spark, odd, scratch):
    items = spark.read.parquet(os.path.join(odd, "order_items.parquet"))
    items.where("order_item_id % 2 = 0").write.parquet(f"{scratch}/items/0")
    matches = streams.refund_match_stream(spark, odd, target=f"{scratch}/out", sources={"order_items": f"{scratch}/items/*"})
    apart = spark.read.parquet(f"{scratch}/out/without_sale/*")
    refunds = spark.read.parquet(os.path.join(odd, "order_item_refunds.parquet")).select("order_item_refund_id").distinct()
    assert apart.count() > 0 and matches.count() + apart.count() == refunds.count()
