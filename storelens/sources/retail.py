"""Monthly retail sales files: typed view and partitioned load.

The files arrive as text: header lines are repeated inside the data, some
lines are empty, some ids are malformed and some measures are words. Lines
are kept or dropped by their id alone; measures that are not numbers become
NULL on a kept line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import to_decimal, to_int, to_timestamp_fmt

ORDER_DATE_FORMAT = "MM/dd/yy HH:mm"
ID_LENGTH = 6


def valid_line() -> Column:
    """A line with an order id of exactly six characters (headers, blanks and padded ids fail)."""
    return F.length("order_id") == ID_LENGTH


def typed_lines(lines: DataFrame) -> DataFrame:
    """All lines with typed measures: quantity INT, price DECIMAL(12,2), order_ts, location."""
    return lines.select(
        "order_id",
        "product",
        to_int("quantity_ordered").alias("quantity"),
        to_decimal("price_each", 12, 2).alias("price"),
        to_timestamp_fmt("order_date", ORDER_DATE_FORMAT).alias("order_ts"),
        F.col("purchase_address").alias("location"),
        "sales_month",
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed lines with a valid id; repeated lines are kept (each is a sale line)."""
    return typed_lines(lines.where(valid_line()))


def load_report(lines: DataFrame) -> DataFrame:
    """Kept and dropped line counts per monthly file."""
    return lines.groupBy("sales_month").agg(
        F.count_if(valid_line()).alias("kept_lines"),
        F.count_if(~valid_line() | F.col("order_id").isNull()).alias("dropped_lines"),
    )


def write_monthly_table(lines: DataFrame, target: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the clean typed lines as Parquet partitioned by ``sales_month``.

    Each month's file becomes one partition folder, so queries of one month
    read only that folder (partition pruning). Lines are gathered by month
    first, large months in several tasks, so that the number of files follows
    the data's size and not the number of input tasks.
    """
    (clean_lines(lines).hint("rebalance", "sales_month")
     .write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("sales_month")
     .parquet(target))
