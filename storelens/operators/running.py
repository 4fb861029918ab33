"""Running totals per key that stay distributed when one key holds most rows.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(...))`` sends every
row of a key to one task; a visitor or crawler holding a third of all rows
would then be processed by a single task. Here the rows are range-partitioned
by (key, order) into slices, so a hot key spans many slices; each slice
computes its local running totals, and each (slice, key) adds the totals of
the same key's earlier slices. That offset table has one row per
(slice, key), so its own window sees at most one row per slice for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import ensure_checkpoint_dir

SLICE = "_slice"


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str], prefix: str = "running_",
                   slices: int | None = None) -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over the key's rows up to this one.

    Rows are ordered by ``order`` within each key (inclusive of the current
    row); ties in ``order`` are summed in an arbitrary but fixed order. NULL
    key values form their own key. The range-partitioned rows are
    checkpointed to the shared checkpoint folder, so slice numbers stay fixed
    if a task is retried.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    staged = (df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
              .withColumn(SLICE, F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = (Window.partitionBy(SLICE, *keys).orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.select("*", *[F.sum(v).over(in_slice).alias(f"_local_{v}") for v in values])
    totals = staged.groupBy(SLICE, *keys).agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = (Window.partitionBy(*keys).orderBy(SLICE)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        F.col(SLICE).alias("_o_slice"), *[F.col(k).alias(f"_o_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in values])
    cond = F.col(SLICE) == F.col("_o_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    joined = local.join(offsets, cond, "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"{prefix}{v}") for v in values])
    return out


def following_values(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """One row per (``keys``, ``order``), with ``value`` of the key's next row added as ``name``; NULL after the last.

    Rows with equal ``keys`` and ``order`` must be copies; one of them stays.
    As in :func:`running_totals`, slices hold a range of the rows, so that a
    hot key spans many. The last row of a slice takes its value from the first
    row of the next one: one row per slice is broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    place = [*keys, order]
    staged = (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *place)
              .dropDuplicates(place).withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True))
    firsts = staged.groupBy(SLICE).agg(F.min_by(F.struct(*keys, value), F.struct(*place)).alias("_first"))
    after = firsts.select(F.col(SLICE).alias("_slice_before"), F.lead("_first").over(Window.orderBy(SLICE)).alias("_after"))
    in_slice = F.lead(value).over(Window.partitionBy(SLICE, *keys).orderBy(order))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_after.{k}"))
    joined = (staged.withColumn("_in_slice", in_slice)
              .join(F.broadcast(after), F.col(SLICE) == F.col("_slice_before"), "left"))
    return joined.select(*df.columns, F.coalesce(
        "_in_slice", F.when(F.col("_after").isNotNull() & same_key, F.col(f"_after.{value}"))).alias(name))
