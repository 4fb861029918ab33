"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from storelens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each node in a link.

    ``links`` has the integer columns ``a`` and ``b``. Each pass hangs every
    node's larger neighbours, then its smaller ones, on the smallest
    neighbour; trees become flat after a number of passes that grows with the
    logarithm of the longest path. Every pass is cut off by a checkpoint in
    the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def distinct(pairs: DataFrame) -> DataFrame:
        return pairs.where("u <> v").repartition("u").distinct()

    def with_least(pairs: DataFrame) -> DataFrame:
        # The rows lie together by u already, so that neither step shuffles them again.
        return distinct(pairs).withColumn("least", F.least("u", F.min("v").over(Window.partitionBy("u"))))

    def state(pairs: DataFrame) -> Row:
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = distinct(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))).checkpoint()
    before, now = None, state(edges)
    while now != before:
        large = with_least(edges.union(edges.select("v", "u"))).where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v"))
        near = with_least(large)
        small = near.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = distinct(small).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
