"""Refunds matched to the sales they reverse while both arrive (Structured Streaming).

A stream-to-stream join keeps both sides in its state, so a refund finds its
sale whichever comes first and however late. No row is ever too late, hence no
watermark: the state holds one row for each item and refund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.streaming.counts import BATCH, change_writer

REFUND, ITEM = "order_item_refund_id", "order_item_id"


def matched(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each refund with the sale of its item; repeated rows count once."""
    sold = items.dropDuplicates([ITEM]).select(
        ITEM, "order_id", "product_id", F.col("created_at").alias("sold_at"), "price_usd")
    back = refunds.dropDuplicates([REFUND]).select(
        REFUND, ITEM, F.col("created_at").alias("refunded_at"), "refund_amount_usd")
    return back.join(sold, ITEM).select(REFUND, ITEM, "order_id", "product_id", "sold_at", "refunded_at", "price_usd",
                                        "refund_amount_usd")


def start_matches(items: DataFrame, refunds: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Write the matches among all that has arrived in two streams below ``sink``, a folder for each batch."""
    return (matched(items, refunds).writeStream.outputMode("append").foreachBatch(change_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def written_matches(spark: SparkSession, sink: str) -> DataFrame:
    """All matches written so far."""
    return spark.read.parquet(sink).drop(BATCH)


def refunds_without_sale(refunds: DataFrame, matches: DataFrame) -> DataFrame:
    """Refunds that have no match, once each."""
    return refunds.dropDuplicates([REFUND]).join(matches.select(REFUND), REFUND, "left_anti")


REFUND_MATCH_SQL = """
SELECT DISTINCT r.order_item_refund_id, r.order_item_id, i.order_id, i.product_id, i.created_at AS sold_at,
       r.created_at AS refunded_at, i.price_usd, r.refund_amount_usd
FROM order_item_refunds r JOIN order_items i ON i.order_item_id = r.order_item_id
"""
