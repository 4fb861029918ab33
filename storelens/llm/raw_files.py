"""Files of raw bytes written and read by Spark.

Spark's text writer puts each row's bytes into its file unchanged, followed
by a separator, and commits a file only when its task succeeds. So formats of
their own get the same safety on any file system that Spark reaches, also
when a task is retried after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_bytes(df: DataFrame, record: Column, path: str, separator: str, compressed: bool = False,
                max_records: int = 0) -> None:
    """Write the binary ``record`` of each row to new files below ``path``, each followed by ``separator``.

    Rows keep their order within a partition. ``max_records`` starts a new
    file after that many records (0: one file for each partition).
    """
    writer = (df.select(record.cast("string").alias("value")).write
              .option("lineSep", separator).option("maxRecordsPerFile", max_records))
    if compressed:
        writer = writer.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
    writer.text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file below ``path``: its ``path`` and ``content``. A file must stay under 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
