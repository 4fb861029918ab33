"""Jobs that write tables: clean loads, the enriched session table, checks with
quarantine, the retail monthly table and key merges.

Each job takes the dataset folder and writes below a new run folder in the
shared checkpoint folder (``spark.checkpoint.dir``), then returns its main
table read back from what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.ranking import row_numbers
from storelens.plans import companies, quality
from storelens.plans.web import kpis
from storelens.session import run_folder
from storelens.sources import retail, web_load
from storelens.sources.catalog import WEB_TABLE_KEYS, TableSet, WebTables


def _raw_web(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = TableSet(spark, base_dir)
    return {name: t[name] for name in WEB_TABLE_KEYS}


def web_dedup_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write clean copies of the five web tables and a row-count report.

    Returns the clean sessions. The report (rows before and after, per table)
    is written to ``<target>/_load_report``.
    """
    target = target or run_folder(spark, "web_dedup_load")
    report = web_load.dedup_load(_raw_web(spark, base_dir), target)
    report.write.mode("errorifexists").parquet(f"{target}/_load_report")
    return spark.read.parquet(f"{target}/website_sessions")


def session_orders_table(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the enriched one-row-per-session table and return it."""
    target = target or run_folder(spark, "session_orders_table")
    t = WebTables(spark, base_dir)
    web_load.write_clustered(kpis.session_orders_table(t.sessions, t.orders), target,
                             ("created_at", "website_session_id"))
    return spark.read.parquet(target)


def retail_monthly_load(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed retail table partitioned by month, plus kept/dropped counts per month.

    Returns the written table with the columns in their typed order.
    """
    target = target or run_folder(spark, "retail_monthly_load")
    lines = TableSet(spark, base_dir)["retail_lines"]
    retail.write_monthly_table(lines, f"{target}/lines")
    retail.load_report(lines).write.mode("errorifexists").parquet(f"{target}/_load_report")
    return spark.read.parquet(f"{target}/lines").select(
        "order_id", "product", "quantity", "price", "order_ts", "location", "sales_month")


def web_integrity_report(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Run the cross-table checks, write offending rows per check, and return the counts."""
    target = target or run_folder(spark, "web_integrity_report")
    raw = _raw_web(spark, base_dir)
    findings = quality.integrity_findings(
        raw["website_sessions"], raw["website_pageviews"], raw["web_orders"],
        raw["order_items"], raw["order_item_refunds"], WEB_TABLE_KEYS)
    for name, rows in findings.items():
        rows.write.mode("errorifexists").parquet(f"{target}/quarantine/{name}")
    written = {name: spark.read.parquet(f"{target}/quarantine/{name}") for name in findings}
    quality.integrity_report(written).write.mode("errorifexists").parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report")


def sessions_upsert_merge(spark: SparkSession, base_dir: str, target: str | None = None,
                          buckets: int = 64) -> DataFrame:
    """Build the clean session table from the first half of the feed, then merge the whole feed.

    The first half is the first n/2 rows by (created_at, session id), numbered
    without a single-partition window. Merging a batch again changes nothing.
    Returns the merged table.
    """
    target = target or run_folder(spark, "sessions_upsert_merge")
    raw = TableSet(spark, base_dir)["website_sessions"]
    key = "website_session_id"
    half = raw.count() // 2
    numbered = row_numbers(raw, [F.asc("created_at"), F.asc(key)], "_row")
    first_half = numbered.where(F.col("_row") <= half).drop("_row")
    web_load.write_bucketed(first_half, target, key, buckets, dedup=True)
    web_load.merge_into(target, raw, key)
    return web_load.read_bucketed(spark, target).select(*raw.columns)


def company_table_inserts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Declare the company table and fill it by successive inserts; the table supplies the keys."""
    target = target or run_folder(spark, "company_table")
    return companies.fill_company_table(TableSet(spark, base_dir)["companies"], f"companies_{uuid.uuid4().hex}", target)


def web_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key and NOT NULL violation counts for the five raw web tables."""
    return quality.web_constraint_check(_raw_web(spark, base_dir), WEB_TABLE_KEYS)


def track_table_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constraint violation counts of the track table."""
    return quality.track_table_check(TableSet(spark, base_dir)["track_features"])
