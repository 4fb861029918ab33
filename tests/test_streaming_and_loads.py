"""Streams that stop and resume, key merges, clean loads and the survey parser."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import diff, spark_rows
from storelens.jobs import loads
from storelens.plans import quality, survey
from storelens.sources import tables, web_load
from storelens.sources.catalog import TableSet
from storelens.streaming import counts


def _split_feed(src: str, folder: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in row order, as a feed arriving in pieces."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_hourly_sessions_resume_after_stop(spark, odd, scratch):
    src = os.path.join(odd, "website_sessions.parquet")
    staging, feed = os.path.join(scratch, "staging"), os.path.join(scratch, "feed")
    os.makedirs(staging)
    os.makedirs(feed)
    pieces = _split_feed(src, staging, 3)
    schema = spark.read.parquet(src).schema
    sink, ck = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    snaps = os.path.join(scratch, "snapshots")
    keys = ["hour_start", "utm_source"]

    def run():
        return counts.run_to_end(spark, feed, schema, counts.hourly_channel_counts, keys, sink, ck,
                                 max_files_per_trigger=1, snapshots=snaps)

    for p in pieces[:2]:
        os.replace(p, os.path.join(feed, os.path.basename(p)))
    run()
    batches_before = len(os.listdir(sink))
    os.replace(pieces[2], os.path.join(feed, os.path.basename(pieces[2])))
    resumed = run()
    assert len(os.listdir(sink)) > batches_before
    expected = (spark.read.parquet(src).dropDuplicates(["website_session_id"])
                .groupBy(counts.hour_start("created_at").alias("hour_start"), "utm_source")
                .agg(F.count("*").alias("sessions")))
    assert diff(spark_rows(resumed), spark_rows(expected)) == ""
    again = run()
    assert diff(spark_rows(again), spark_rows(expected)) == ""
    assert len(os.listdir(snaps)) == 2
    assert counts.snapshot(spark, sink, keys, snaps) is None
    from_batches = counts.current_table(spark, sink, keys)
    assert diff(spark_rows(from_batches), spark_rows(expected)) == ""


def test_daily_orders_count_repeated_rows_once(spark, scratch):
    # made-up order feed: order 1 is re-sent in a later file, order 3 arrives late
    rows = [
        (1, dt.datetime(2014, 3, 1, 10), 10, 7, 1, 1, Decimal("49.99"), Decimal("19.49")),
        (2, dt.datetime(2014, 3, 1, 11), 11, 8, 2, 2, None, Decimal("4.00")),
        (1, dt.datetime(2014, 3, 1, 10), 10, 7, 1, 1, Decimal("49.99"), Decimal("19.49")),
        (3, dt.datetime(2014, 2, 1, 9), 12, 9, 1, 1, Decimal("10.00"), Decimal("4.00")),
    ]
    schema = ("order_id long, created_at timestamp_ntz, website_session_id long, user_id long, "
              "primary_product_id int, items_purchased int, price_usd decimal(12,2), cogs_usd decimal(12,2)")
    feed = os.path.join(scratch, "feed")
    for i in range(0, 4, 2):
        spark.createDataFrame(rows[i:i + 2], schema).coalesce(1).write.parquet(f"{feed}/{i}")
    source = f"{feed}/*"
    got = counts.run_to_end(spark, source, spark.createDataFrame([], schema).schema,
                            counts.daily_order_counts, ["order_date", "primary_product_id"],
                            os.path.join(scratch, "table"), os.path.join(scratch, "ck"))
    result = {(r.order_date, r.primary_product_id): (r.orders, r.revenue) for r in got.collect()}
    assert result == {
        (dt.date(2014, 3, 1), 1): (1, Decimal("49.99")),
        (dt.date(2014, 3, 1), 2): (1, None),
        (dt.date(2014, 2, 1), 1): (1, Decimal("10.00")),
    }


def test_merge_replaces_inserts_and_is_idempotent(spark, scratch):
    schema = "id long, v string"
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    batch = spark.createDataFrame([(2, "B"), (2, "B"), (4, "d")], schema)
    path = os.path.join(scratch, "t")
    web_load.write_bucketed(target, path, "id", 4)
    web_load.merge_into(path, batch, "id", 4)
    first = sorted(tuple(r) for r in web_load.read_bucketed(spark, path).select("id", "v").collect())
    web_load.merge_into(path, batch, "id", 4)
    second = sorted(tuple(r) for r in web_load.read_bucketed(spark, path).select("id", "v").collect())
    assert first == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert second == first
    with pytest.raises(ValueError, match="4 buckets"):
        web_load.merge_into(path, batch, "id", 8)


def test_merge_spreads_a_bucket_over_several_tasks(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        web_load.write_bucketed(rows.where("id < 10000"), path, "id", 1)
        web_load.merge_into(path, rows, "id")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    merged = web_load.read_bucketed(spark, path)
    assert merged.count() == 20_000 and len(merged.inputFiles()) > 1


def test_sessions_merge_equals_distinct_rows(spark, odd, scratch):
    merged = loads.sessions_upsert_merge(spark, odd, target=os.path.join(scratch, "t"), buckets=4)
    raw = TableSet(spark, odd)["website_sessions"]
    assert diff(spark_rows(merged), spark_rows(raw.distinct())) == ""


def test_dedup_load_reports_counts(spark, odd, scratch):
    target = os.path.join(scratch, "clean")
    loads.web_dedup_load(spark, odd, target=target)
    report = {r.table_name: (r.rows_before, r.rows_after)
              for r in spark.read.parquet(f"{target}/_load_report").collect()}
    t = TableSet(spark, odd)
    for name, (before, after) in report.items():
        assert before == t[name].count()
        assert after == t[name].distinct().count()
    assert len(report) == 5


def test_retail_load_partitions_by_month_and_reports_drops(spark, odd, scratch):
    target = os.path.join(scratch, "retail")
    table = loads.retail_monthly_load(spark, odd, target=target)
    months = {d.split("=")[1] for d in os.listdir(f"{target}/lines") if d.startswith("sales_month=")}
    assert months == {str(r.sales_month) for r in table.select("sales_month").distinct().collect()}
    report = spark.read.parquet(f"{target}/_load_report")
    raw = TableSet(spark, odd)["retail_lines"]
    assert report.agg(F.sum("kept_lines")).first()[0] == table.count()
    assert report.agg(F.sum("kept_lines") + F.sum("dropped_lines")).first()[0] == raw.count()


def test_survey_values_and_dates_parse_like_the_declared_table(spark):
    # made-up survey lines: rounding at load, a blank value, padded, unpadded, ISO and impossible dates
    cols = ["indicator", "group_name", "state", "subgroup", "phase", "time_period", "time_period_label",
            "time_period_start", "time_period_end", "value", "low_ci", "high_ci", "confidence_interval",
            "quartile_range", "quartile_number", "suppression_flag"]
    rows = [
        ("x", "By Sex", "United States", "Male", "3.0", "40", "", "6/1/2022", "6/13/2022", "42.4", "", "", "",
         "", "", ""),
        ("x", "By Sex", "United States", "Male", "3", "40", "", "06/01/2022", "6/13/2022", "39.5", "", "", "",
         "", "", "1"),
        ("x", "By Sex", "United States", "Female", "3", "40", "", "2022-06-01", "", "", "", "", "", "", "", ""),
        ("x", "By State", "Texas", "Texas", "3", "40", "", "37/1/2023", "", "12.0", "", "", "", "", "", ""),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    typed = survey.survey_ingest(raw).collect()
    assert [r.value for r in typed] == [Decimal(42), Decimal(40), None, Decimal(12)]
    assert [r.start_date for r in typed] == [dt.date(2022, 6, 1)] * 3 + [None]
    assert [r.phase for r in typed] == [Decimal(3)] * 4
    wide = survey.survey_wide(survey.survey_ingest(raw)).where(F.col("survey_start_date").isNotNull()).collect()
    assert len(wide) == 1
    assert wide[0]["male"] == 41.0 and wide[0]["female"] is None


def test_survey_csv_round_trip(spark, odd, scratch):
    raw = TableSet(spark, odd)["survey_measures"]
    path = os.path.join(scratch, "survey_csv")
    survey.write_survey_csv(raw, path)
    back = survey.read_survey_csv(spark, path)
    assert diff(spark_rows(back), spark_rows(raw.select(*survey.SURVEY_TEXT_COLUMNS))) == ""


def test_declared_table_accepts_rows_by_name_and_checks_constraints(spark, scratch):
    tables.create_typed_table(spark, "companies", os.path.join(scratch, "companies"), table="t_companies")
    # made-up companies: one repeated id, one row without a name or industry
    tables.insert_rows(spark, "t_companies", [
        {"company_id": 1, "company_name": "Acme", "industry": "Retail", "revenue": 12.5},
        {"company_id": 2, "company_name": "Globex", "employees": 40},
    ])
    tables.insert_rows(spark, "t_companies", [(2, None), (3, "Initech")], columns=["company_id", "company_name"])
    df = spark.table("t_companies")
    assert df.schema == tables.declared_schema("companies")
    assert df.count() == 4
    checks = {r.column_name: (r.null_values, r.duplicate_keys)
              for r in quality.constraint_counts(df, "companies", "company_id").collect()}
    assert checks["company_id"] == (0, 1)
    assert checks["company_name"] == (1, 0)
    assert checks["industry"] == (3, 0)
    spark.sql("DROP TABLE t_companies")


def test_repeats_count_once_and_late_rows_still_count(spark, scratch):
    # made-up session feed in six files; session 4 arrives late, sessions 6 and
    # 7 move event time on, then session 2 is re-sent and session 8 first
    # arrives, both days late
    schema = ("website_session_id long, created_at timestamp_ntz, user_id long, is_repeat_session int, "
              "utm_source string, utm_campaign string, utm_content string, device_type string, "
              "http_referer string")

    def row(i, day, hour):
        return (i, dt.datetime(2014, 1, day, hour), i, 0, "gsearch", "nonbrand", None, "desktop", None)

    files = [[row(1, 1, 10), row(2, 1, 11)], [row(1, 1, 10), row(3, 3, 9)],
             [row(4, 1, 12), row(5, 2, 23)], [row(6, 6, 0)], [row(7, 6, 1)], [row(2, 1, 11), row(8, 1, 13)]]
    feed = os.path.join(scratch, "feed")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/{i}")
    keys = ["hour_start", "utm_source"]

    def run(name, aggregate):
        table = counts.run_to_end(
            spark, f"{feed}/*", spark.createDataFrame([], schema).schema, aggregate, keys,
            os.path.join(scratch, name, "table"), os.path.join(scratch, name, "ck"),
            max_files_per_trigger=1)
        per_day = table.groupBy(F.dayofmonth("hour_start").alias("day")).agg(F.sum("sessions").alias("n"))
        return {r.day: r.n for r in per_day.collect()}

    exact = run("exact", counts.hourly_channel_counts)
    assert exact == {1: 4, 2: 1, 3: 1, 6: 2}


def test_upsert_by_key_on_dataframes(spark):
    schema = "id long, v string"
    target = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    batch = spark.createDataFrame([(2, "B"), (2, "B"), (3, "c")], schema)
    merged = web_load.upsert_by_key(target, batch, "id")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    again = web_load.upsert_by_key(merged, batch, "id")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "a"), (2, "B"), (3, "c")]
