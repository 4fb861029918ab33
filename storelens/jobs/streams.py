"""Streaming jobs over the session and order feeds.

Each job reads its table's Parquet file(s) as a stream, runs to the end of
what has arrived, and returns the current totals. The sink and the
checkpoint live in a run folder below ``spark.checkpoint.dir``; passing the
same ``target`` again resumes from the checkpoint.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from storelens.session import run_folder
from storelens.streaming import carts, counts, refund_matches


def _feed(base_dir: str, table: str) -> str:
    """A glob naming the table's Parquet file, a form the streaming file source accepts."""
    return os.path.join(base_dir, f"{table}.parque[t]")


def streaming_hourly_channel_sessions(spark: SparkSession, base_dir: str,
                                      target: str | None = None,
                                      source: str | None = None) -> DataFrame:
    """Distinct sessions per (hour, utm_source), kept current as session rows arrive."""
    target = target or run_folder(spark, "streaming_hourly_channel_sessions")
    source = source or _feed(base_dir, "website_sessions")
    schema = spark.read.parquet(os.path.join(base_dir, "website_sessions.parquet")).schema
    return counts.run_to_end(spark, source, schema,
                             counts.hourly_channel_counts,
                             ["hour_start", "utm_source"], f"{target}/table", f"{target}/checkpoint",
                             snapshots=f"{target}/snapshots")


def streaming_daily_orders(spark: SparkSession, base_dir: str, target: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Distinct orders and revenue per (order date, primary product) from the order feed."""
    target = target or run_folder(spark, "streaming_daily_orders")
    source = source or _feed(base_dir, "web_orders")
    schema = spark.read.parquet(os.path.join(base_dir, "web_orders.parquet")).schema
    return counts.run_to_end(spark, source, schema,
                             counts.daily_order_counts,
                             ["order_date", "primary_product_id"], f"{target}/table",
                             f"{target}/checkpoint", snapshots=f"{target}/snapshots")


def _arriving(spark: SparkSession, base_dir: str, table: str, sources: dict[str, str] | None) -> DataFrame:
    """The table's file, or the files that ``sources`` names for it, as a stream."""
    schema = spark.read.parquet(os.path.join(base_dir, f"{table}.parquet")).schema
    return spark.readStream.schema(schema).parquet((sources or {}).get(table) or _feed(base_dir, table))


def abandoned_carts_stream(spark: SparkSession, base_dir: str, target: str | None = None,
                           sources: dict[str, str] | None = None) -> DataFrame:
    """Visits that saw the cart but didn't order within 30 minutes, found while views and orders arrive."""
    target = target or run_folder(spark, "abandoned_carts")
    carts.start_visit_states(
        _arriving(spark, base_dir, "website_pageviews", sources), _arriving(spark, base_dir, "web_orders", sources),
        f"{target}/table", f"{target}/checkpoint").awaitTermination()
    return carts.abandoned_carts(spark, f"{target}/table")


def refund_match_stream(spark: SparkSession, base_dir: str, target: str | None = None,
                        sources: dict[str, str] | None = None) -> DataFrame:
    """Each refund matched to its sale while both arrive.

    Refunds that have no sale so far are written to a folder of this run below ``<target>/without_sale``.
    """
    target = target or run_folder(spark, "refund_matches")
    refund_matches.start_matches(
        _arriving(spark, base_dir, "order_items", sources), _arriving(spark, base_dir, "order_item_refunds", sources),
        f"{target}/table", f"{target}/checkpoint").awaitTermination()
    matches = refund_matches.written_matches(spark, f"{target}/table")
    arrived = spark.read.parquet((sources or {}).get("order_item_refunds")
                                 or os.path.join(base_dir, "order_item_refunds.parquet"))
    refund_matches.refunds_without_sale(arrived, matches).write.parquet(
        f"{target}/without_sale/{uuid.uuid4().hex}")
    return matches
