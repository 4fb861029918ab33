"""Abandoned carts, found while page views and orders arrive (Structured Streaming).

Both feeds become one stream of what each row tells about its visit, and a
running aggregate per visit keeps the first cart view, the last page and the
first order. All three are minima or maxima, so late and repeated rows change
nothing but what they should, and a crawler's many views are combined before
they are shuffled. Every batch writes the visits it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.web import PAGEVIEW, SESSION, URL
from storelens.streaming.counts import change_writer, current_table

CART = "/cart"
MINUTES = 30


def visit_states(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visit: first cart view ``cart_at``, ``last_view`` (id and URL) and first order ``ordered_at``."""
    views = pageviews.select(SESSION, F.when(F.col(URL) == CART, F.col("created_at")).alias("cart_at"),
                             F.struct(PAGEVIEW, URL).alias("last_view"))
    told = views.unionByName(orders.select(SESSION, F.col("created_at").alias("ordered_at")), allowMissingColumns=True)
    return told.groupBy(SESSION).agg(F.min("cart_at").alias("cart_at"), F.max("last_view").alias("last_view"),
                                     F.min("ordered_at").alias("ordered_at"))


def start_visit_states(pageviews: DataFrame, orders: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep the state of every visit up to date below ``sink`` with all that has arrived in two streams."""
    return (visit_states(pageviews, orders).writeStream.outputMode("update").foreachBatch(change_writer(sink))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def abandoned_carts(spark: SparkSession, sink: str, minutes: int = MINUTES) -> DataFrame:
    """Visits that saw the cart and placed no order up to ``minutes`` later, by the states in ``sink``."""
    late = F.col("ordered_at") > F.col("cart_at") + F.make_dt_interval(mins=F.lit(minutes))
    return (current_table(spark, sink, [SESSION])
            .where(F.col("cart_at").isNotNull() & (F.col("ordered_at").isNull() | late))
            .select(SESSION, "cart_at", F.col(f"last_view.{URL}").alias("last_page")))


ABANDONED_CARTS_SQL = """
WITH c AS (
  SELECT website_session_id, MIN(created_at) FILTER (pageview_url = '/cart') AS cart_at,
         FIRST(pageview_url ORDER BY website_pageview_id DESC) AS last_page
  FROM website_pageviews GROUP BY website_session_id
)
SELECT website_session_id, cart_at, last_page FROM c
WHERE cart_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM web_orders o
  WHERE o.website_session_id = c.website_session_id AND o.created_at <= c.cart_at + INTERVAL 30 MINUTE)
"""
