"""Clean copies of the raw web tables, and key-based merges into them.

The raw tables repeat some rows exactly; rows with equal ids are copies. The
load keeps one row per id and changes no value, so orphans and dirty text
survive for the checks and studies to assess.

Scale notes: each clean table takes one shuffle, a range partitioning on
(``created_at``, id) that both groups the copies for de-duplication and
clusters the output by time (ids are unique, so no range is hot). Every
study's time-window filter then skips files and row groups by their min/max
statistics, and each task writes one contiguous time range instead of a file
per day.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.sources.catalog import WEB_TABLE_KEYS


def dedup_clustered(df: DataFrame, key: str, time: str = "created_at") -> DataFrame:
    """One row per ``key``, range-partitioned and sorted by (``time``, ``key``), in one shuffle.

    Copies share their key and so their time; de-duplicating on (time, key)
    is therefore the same as on the key, and the range partitioning on those
    columns already groups each key's copies, so the de-duplication needs no
    second shuffle.
    """
    return (df.repartitionByRange(time, key)
            .dropDuplicates([time, key])
            .sortWithinPartitions(time, key))


def write_clustered(df: DataFrame, target: str, order: Sequence[str] = ("created_at",)) -> None:
    """Write ``df`` as Parquet, range-partitioned and sorted by ``order``.

    Put a unique column last in ``order`` so that many rows sharing one
    timestamp still spread over several partitions.
    """
    (df.repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .write.mode("errorifexists")
     .parquet(target))


def dedup_load(raw: dict[str, DataFrame], target: str,
               keys: dict[str, str] = WEB_TABLE_KEYS) -> DataFrame:
    """Write a clean copy of each raw table below ``target``; return the row counts.

    Returns one row per table: ``rows_before`` and ``rows_after``, read from the
    raw input and the written output.
    """
    spark = next(iter(raw.values())).sparkSession
    counts = []
    for name, df in raw.items():
        path = f"{target}/{name}"
        dedup_clustered(df, keys[name]).write.mode("errorifexists").parquet(path)
        counts.append((name, df.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


KEY_BUCKET = "key_bucket"


def key_bucket(key: str, buckets: int):
    """Bucket of a key: a stable hash of the key modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``: batch rows replace, new keys insert.

    Planned as an anti join (target rows whose key the batch does not carry)
    plus the batch itself, so both sides are shuffled once by the key. The
    batch is reduced to one row per key first; a re-sent row therefore never
    appears twice, and merging the same batch again yields the same table.
    """
    fresh = batch.dropDuplicates([key])
    kept = target.join(fresh.select(key), key, "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


def _publish(rows: DataFrame, path: str, buckets: int, touched: Sequence[int], number: int) -> None:
    """Write a new version of the ``touched`` buckets, then make it the current one.

    Readers follow the log of versions, which is written last: until then, and
    if the write fails, they see the table as it was. Large buckets are spread
    over several tasks and files, small ones share a task.
    """
    folder = uuid.uuid4().hex
    (rows.hint("rebalance", KEY_BUCKET).write.mode("errorifexists").partitionBy(KEY_BUCKET)
     .parquet(f"{path}/data/{folder}"))
    entry = (number, folder, buckets, list(touched), rows.schema.json())
    (rows.sparkSession.createDataFrame(
        [entry], "number int, folder string, buckets int, touched array<int>, row_schema string")
     .coalesce(1).write.mode("append").parquet(f"{path}/versions"))


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int, dedup: bool = False) -> None:
    """Create a table at ``path`` whose rows lie in ``buckets`` folders by key; read it with :func:`read_bucketed`.

    With ``dedup`` one row per key is kept (rows with equal keys are copies).
    """
    rows = df.dropDuplicates([key]) if dedup else df
    _publish(rows.withColumn(KEY_BUCKET, key_bucket(key, buckets)), path, buckets, range(buckets), 0)


def _versions(spark: SparkSession, path: str) -> list[Row]:
    """The log of versions, oldest first: one row for each merge."""
    return spark.read.parquet(f"{path}/versions").orderBy("number").collect()


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a bucketed table, with their ``key_bucket``."""
    log = _versions(spark, path)
    current = {bucket: entry.folder for entry in log for bucket in entry.touched}
    schema = StructType.fromJson(json.loads(log[-1].row_schema))
    parts = [spark.read.schema(schema).parquet(f"{path}/data/{folder}").select(*schema.names).where(
                 F.col(KEY_BUCKET).isin([b for b, f in current.items() if f == folder]))
             for folder in dict.fromkeys(current.values())]
    return reduce(DataFrame.unionByName, parts)


def merge_into(path: str, batch: DataFrame, key: str, buckets: int | None = None) -> None:
    """Upsert ``batch`` into the bucketed table at ``path``, rewriting touched buckets only.

    Batch rows replace, new keys insert, and a re-sent row never appears
    twice. The rows are joined by key, so a bucket isn't bound to one task.
    The list of touched buckets is bounded by their number, which the table
    knows; a different ``buckets`` raises ``ValueError``. Merge one batch at a
    time.
    """
    spark = batch.sparkSession
    last = _versions(spark, path)[-1]
    if buckets not in (None, last.buckets):
        raise ValueError(f"the table at {path} has {last.buckets} buckets, not {buckets}")
    staged = batch.withColumn(KEY_BUCKET, key_bucket(key, last.buckets))
    touched = sorted(r[0] for r in staged.select(KEY_BUCKET).distinct().collect())
    current = read_bucketed(spark, path).where(F.col(KEY_BUCKET).isin(touched))
    _publish(upsert_by_key(current, staged, key), path, last.buckets, touched, last.number + 1)


WEB_DEDUP_LOAD_SQL = """
SELECT DISTINCT * FROM website_sessions
"""

SESSIONS_UPSERT_MERGE_SQL = WEB_DEDUP_LOAD_SQL
