"""Refund timing: how long after the sale items come back, per product and month of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_refund_lag(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per (year and month of sale, product): items sold, items refunded and refund delay.

    An item counts once however many refunds it has; its delay is the days
    from the sale to its first refund (calendar days, time of day ignored).
    Refunds are reduced to one row per item before the join, so both sides
    meet on one hash partitioning of the item id.
    """
    sold = items.dropDuplicates(["order_item_id"]).select("order_item_id", "created_at", "product_id")
    first_refund = refunds.groupBy("order_item_id").agg(F.min("created_at").alias("refunded_at"))
    joined = sold.join(first_refund, "order_item_id", "left")
    lag = F.datediff(F.to_date("refunded_at"), F.to_date("created_at"))
    return (joined.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo"), "product_id")
            .agg(F.count("*").alias("items_sold"),
                 F.count("refunded_at").alias("items_refunded"),
                 F.avg(lag).alias("avg_days_to_refund"),
                 F.max(lag).alias("max_days_to_refund")))


PRODUCT_REFUND_LAG_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, created_at, product_id FROM order_items),
r AS (SELECT order_item_id, MIN(created_at) AS refunded_at FROM order_item_refunds GROUP BY 1),
j AS (
  SELECT i.*, r.refunded_at,
         date_diff('day', CAST(i.created_at AS DATE), CAST(r.refunded_at AS DATE)) AS lag
  FROM i LEFT JOIN r ON r.order_item_id = i.order_item_id
)
SELECT year(created_at) AS yr, month(created_at) AS mo, product_id,
       COUNT(*) AS items_sold, COUNT(refunded_at) AS items_refunded,
       AVG(lag) AS avg_days_to_refund, MAX(lag) AS max_days_to_refund
FROM j GROUP BY 1, 2, 3
"""
