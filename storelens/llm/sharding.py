"""Reproducible shuffling of a corpus into shards.

Each row's place follows from its global row number by a keyed permutation,
so a loader can compute the shard and slot of any row, and the same seed
always gives the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.permutation import permuted
from storelens.operators.ranking import row_numbers

def assign_shards(docs: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. shards - 1) and ``slot`` (0, 1, ... without gaps in each shard) to each row.

    Rows are numbered in the order of ``key``; row n of N goes to place p of
    the permuted order, which is slot p // shards of shard p % shards. So row
    counts of shards differ by one at most, however the keys or texts are
    distributed. Rows with equal keys are numbered in an arbitrary but fixed
    order, null keys first. Pass only the columns that are needed: all of them
    are sorted by ``key``.
    """
    numbered = row_numbers(docs.drop("shard", "slot"), [key], "_row")
    total = numbered.count()
    place = F.col("_place")
    return (numbered.withColumn("_place", permuted(F.col("_row") - 1, max(total, 1), lambda *x: F.xxhash64(F.lit(seed), *x)))
            .withColumns({"shard": F.pmod(place, F.lit(shards)).cast("int"),
                          "slot": ((place - F.pmod(place, F.lit(shards))) / shards).cast("long")})
            .drop("_row", "_place"))


def write_shards(docs: DataFrame, placed: DataFrame, key: str, path: str) -> None:
    """Write ``docs`` below ``path`` as one folder for each shard, in the order of the slots.

    ``placed`` has ``key``, ``shard`` and ``slot`` for each row. A shard's rows
    are spread over as many tasks as its size needs, each of which writes a
    consecutive range of slots.
    """
    rows = docs.drop("shard", "slot").join(placed.select(key, "shard", "slot"), key)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
