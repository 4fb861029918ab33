"""Ordering operators: row numbering and best rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.joins import join_split_hot_keys
from storelens.session import ensure_checkpoint_dir

_RECORD_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def row_numbers(df: DataFrame, order: Sequence[str | Column], name: str = "row_key") -> DataFrame:
    """Number rows 1..n without gaps in ``order``, without a single-partition window.

    The rows are range-partitioned and sorted by ``order``; each row gets its
    position inside its partition, and each partition the number of rows in
    the partitions before it (a table with one row per partition, so its
    broadcast is bounded by the partition count, not by the data). The
    sorted rows are checkpointed to the shared checkpoint folder so both uses
    see the same assignment, even after an executor is lost.
    Equal sort keys are numbered in an arbitrary but fixed order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    within = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _RECORD_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + within + 1)
            .drop("_part", "_pos", "_offset"))


def top_per_group(df: DataFrame, group: Sequence[str], score: str) -> DataFrame:
    """Rows whose ``score`` equals their group's maximum, ties kept; null groups count as groups.

    ``df`` is checkpointed to the shared checkpoint folder first, so it is
    computed once however often the plan below reads it. The group maximum
    is a partial aggregate (a hot group is reduced map-side instead of being
    sorted in one task); rows join it back on the group, and groups holding a
    large share of the rows are split off and joined by broadcast, so no task
    receives a hot group's rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.checkpoint(eager=True)
    best = rows.groupBy(*group).agg(F.max(score).alias("_best"), F.count("*").alias("_rows"))
    joined = join_split_hot_keys(rows, best, list(group), "_rows", null_safe=True)
    return joined.where(F.col(score) == F.col("_best")).drop("_best", "_rows")
