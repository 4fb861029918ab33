"""Running counts over arriving session and order rows (Structured Streaming).

Rows arrive in file order, with late rows (old timestamps at the end of a
feed) and exact repeats. Each stream first drops repeated ids, then keeps a
running aggregate per key. Late rows still count, so no watermark is set: the
de-duplication state keeps every id seen, in the state store of the checkpoint
(the RocksDB provider spills it to local disk and snapshots it to the
checkpoint folder).

Output: every micro-batch writes the keys whose totals changed, tagged with
its batch id, to ``<sink>/batch_id=<n>``, overwriting that folder. A batch
replayed after a failure therefore rewrites the same folder instead of
appending twice, and the checkpoint makes a restarted query resume at the
first unfinished batch. The current table is the latest row of each key;
a snapshot of it can be written after a run, and later reads start from the
newest snapshot and read only the batches written after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"


def hour_start(ts: str | Column) -> Column:
    """A zone-less ``ts`` truncated to the hour.

    Built from its calendar fields, so the result does not depend on the
    session time zone (truncating through a zoned timestamp would move wall
    times that fall in a daylight-saving gap).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def hourly_channel_counts(sessions: DataFrame) -> DataFrame:
    """Distinct sessions per (hour, utm_source); NULL source is a group."""
    return (sessions.dropDuplicates(["website_session_id"])
            .groupBy(hour_start("created_at").alias("hour_start"), "utm_source")
            .agg(F.count("*").alias("sessions")))


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders and their revenue per (order date, primary product)."""
    return (orders.dropDuplicates(["order_id"])
            .groupBy(F.to_date("created_at").alias("order_date"), "primary_product_id")
            .agg(F.count("*").alias("orders"),
                 F.sum("price_usd").cast("decimal(22,2)").alias("revenue")))


def change_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    return write


def start_counts(spark: SparkSession, source: str, schema: StructType,
                 aggregate: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start a stream of ``aggregate`` over Parquet files at ``source`` (a folder or glob).

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running, one micro-batch per trigger.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (aggregate(reader.parquet(source))
              .writeStream.outputMode("update")
              .foreachBatch(change_writer(sink))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOT = "upto_batch"


def _folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the sub-folders ``<prefix>=<n>`` of ``path`` (none if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{prefix}="))


def _changes(spark: SparkSession, sink: str, snapshots: str | None,
             upto: int | None = None) -> DataFrame:
    """Change rows since the newest snapshot (that snapshot included), up to batch ``upto``."""
    changes = spark.read.parquet(sink)
    if upto is not None:
        changes = changes.where(F.col(BATCH) <= upto)
    done = _folders(spark, snapshots, SNAPSHOT) if snapshots else []
    if not done:
        return changes
    last = done[-1]
    base = (spark.read.parquet(f"{snapshots}/{SNAPSHOT}={last}")
            .withColumn(BATCH, F.lit(last).cast(changes.schema[BATCH].dataType)))
    return changes.where(F.col(BATCH) > last).unionByName(base.select(*changes.columns))


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in (*keys, BATCH)]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_table(spark: SparkSession, sink: str, keys: Sequence[str],
                  snapshots: str | None = None) -> DataFrame:
    """The latest row of each key (the current totals).

    Reads the newest snapshot in ``snapshots`` (if any) and only the batch
    folders written after it; batch folders are pruned by their ``batch_id``
    partition value, so the read does not grow with old batches.
    """
    return _latest(_changes(spark, sink, snapshots), keys)


def snapshot(spark: SparkSession, sink: str, keys: Sequence[str], snapshots: str) -> int | None:
    """Write the current table as of the last written batch to ``<snapshots>/upto_batch=<n>``.

    The snapshot holds exactly the batches up to ``n``, even if newer ones land
    meanwhile. Nothing is deleted. Returns ``n``, or None when no batch is
    newer than the last snapshot.
    """
    batches = _folders(spark, sink, BATCH)
    done = _folders(spark, snapshots, SNAPSHOT)
    if not batches or (done and done[-1] >= batches[-1]):
        return None
    upto = batches[-1]
    _latest(_changes(spark, sink, snapshots, upto), keys).write.mode("errorifexists").parquet(
        f"{snapshots}/{SNAPSHOT}={upto}")
    return upto


def run_to_end(spark: SparkSession, source: str, schema: StructType,
               aggregate: Callable[[DataFrame], DataFrame], keys: Sequence[str],
               sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
               snapshots: str | None = None) -> DataFrame:
    """Process everything available at ``source``, then return the current table.

    With ``snapshots``, the current table is also written there as a snapshot
    once the run ends, so the next read starts from it.
    """
    query = start_counts(spark, source, schema, aggregate, sink, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    if snapshots:
        snapshot(spark, sink, keys, snapshots)
    return current_table(spark, sink, keys, snapshots)


STREAMING_HOURLY_CHANNEL_SESSIONS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, utm_source,
       COUNT(DISTINCT website_session_id) AS sessions
FROM website_sessions GROUP BY 1, 2
"""

STREAMING_DAILY_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, primary_product_id, price_usd FROM web_orders)
SELECT CAST(created_at AS DATE) AS order_date, primary_product_id,
       COUNT(*) AS orders, SUM(price_usd) AS revenue
FROM o GROUP BY 1, 2
"""
