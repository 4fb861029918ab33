"""Inventory pricing reports over an items table.

``items`` has item_id, item_name, category, price DECIMAL(10,2) and
stock_quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.aggregates import exact_mean

ITEM_COLUMNS = ["item_id", "item_name", "category", "price", "stock_quantity"]


def items_by_price(items: DataFrame) -> DataFrame:
    """All items, highest price first, ties by id."""
    return items.select(*ITEM_COLUMNS).orderBy(F.desc_nulls_last("price"), "item_id")


def items_price_extremes(items: DataFrame) -> DataFrame:
    """Highest and lowest price."""
    return items.agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))


def category_avg_price(items: DataFrame, category: str | Column) -> DataFrame:
    """Mean price of one category (NULL if it has no items)."""
    cat = F.lit(category) if isinstance(category, str) else category
    return items.where(F.col("category") == cat).agg(exact_mean("price").alias("avg_price"))


def category_summary(items: DataFrame) -> DataFrame:
    """Item count and mean price per category."""
    return items.groupBy("category").agg(F.count("*").alias("item_count"),
                                         exact_mean("price").alias("avg_price"))


def category_below_average(items: DataFrame) -> DataFrame:
    """Items priced below the overall mean price, counted per category."""
    # price < sum / n, compared exactly as price * n < sum in decimal arithmetic
    total = items.select(F.sum("price")).scalar()
    n = items.select(F.count("price")).scalar()
    return (items.where(F.col("price") * n < total).groupBy("category")
            .agg(F.count("*").alias("item_count")))
