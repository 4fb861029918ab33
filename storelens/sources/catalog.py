"""Named Parquet tables below one base folder.

A dataset is a folder holding one ``<name>.parquet`` per table. Reading goes
through ``spark.read.parquet`` so filters and column selections of the
analyses reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class TableSet:
    """Lazy access to the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)


class WebTables(TableSet):
    """The shop's clickstream and commerce tables, as delivered (repeats included)."""

    @property
    def sessions(self) -> DataFrame:
        return self.read("website_sessions")

    @property
    def pageviews(self) -> DataFrame:
        return self.read("website_pageviews")

    @property
    def orders(self) -> DataFrame:
        return self.read("web_orders")

    @property
    def items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def refunds(self) -> DataFrame:
        return self.read("order_item_refunds")


WEB_TABLE_KEYS = {
    "website_sessions": "website_session_id",
    "website_pageviews": "website_pageview_id",
    "web_orders": "order_id",
    "order_items": "order_item_id",
    "order_item_refunds": "order_item_refund_id",
}
