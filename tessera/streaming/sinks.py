"""Stream sinks with exactly-once results across restarts.

Two kinds of output:

- **Append tables** use Spark's file sink: each micro-batch's files are listed in the
  sink's own log, and readers of the folder only see files of committed batches.
- **Keyed tables** (running aggregates, upserts) receive, per micro-batch, the rows
  whose key changed.  Each batch is written to its own folder ``batch_id=N`` with
  overwrite, so a batch that is replayed after a failure replaces its earlier partial
  output instead of adding to it.  The current table is the newest change per key,
  one hash aggregation (``max_by``) with map-side combining, no sort.

``compact`` snapshots the current rows as of the last committed batch, so readers of a
long-running query read one snapshot plus the batches after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def with_trigger(writer, available_now: bool = True, processing_time: str | None = None):
    """``processing_time`` (e.g. '1 minute') runs continuously; otherwise
    ``available_now`` processes what is there and stops; with neither, Spark's
    default trigger starts a batch as soon as the previous one ends."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The newest micro-batch a streaming query has committed, from its checkpoint."""
    ids = [int(n) for n in _names(spark, f"{checkpoint.rstrip('/')}/commits") if n.isdigit()]
    return max(ids) if ids else None


SNAPSHOTS = "_snapshots"


class KeyedChangeTable:
    """A keyed table kept current by a streaming query in update mode.

    Layout: ``batch_id=N/`` holds the rows whose key changed in micro-batch N;
    ``_snapshots/upto=N/`` (hidden from plain readers) holds all current rows as of
    batch N.  The current table is the newest row per key over the latest complete
    snapshot and the batches after it, so readers skip compacted history through
    partition pruning on ``batch_id``."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """foreachBatch target: store the changed rows of one micro-batch."""
        changes.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def start(
        self,
        updates: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query that keeps this table current."""
        writer = updates.writeStream.outputMode("update").foreachBatch(self.write_batch)
        writer = writer.option("checkpointLocation", checkpoint)
        return with_trigger(writer, available_now, processing_time).start()

    def latest_snapshot(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """The batch id of the newest complete snapshot (at most ``upto``)."""
        folder = f"{self.path}/{SNAPSHOTS}"
        done = [
            int(n.split("=", 1)[1]) for n in _names(spark, folder)
            if n.startswith("upto=") and _exists(spark, f"{folder}/{n}/_SUCCESS")
        ]
        done = [b for b in done if upto is None or b <= upto]
        return max(done) if done else None

    def read_current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest row per key, over all stored batches or those up to ``upto``."""
        cols = [f.name for f in self.schema.fields]
        stored = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())])
        if not _exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(stored).parquet(self.path)
        base = self.latest_snapshot(spark, upto)
        if base is not None:
            rows = rows.where(F.col(BATCH_COLUMN) > base)
        if upto is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= upto)
        if base is not None:
            snapshot = spark.read.schema(self.schema).parquet(f"{self.path}/{SNAPSHOTS}/upto={base}")
            rows = snapshot.withColumn(BATCH_COLUMN, F.lit(base).cast("long")).unionByName(rows)
        values = [c for c in cols if c not in self.keys]
        if not values:
            return rows.select(*cols).distinct()
        newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_row.*")

    def compact(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Snapshot the current rows as of the last committed micro-batch.

        Only committed batches are folded in (a batch that is written but not yet
        committed may still be replayed).  Earlier folders are left in place; the
        snapshot only lets readers skip them.  Returns the batch id snapshotted."""
        upto = last_committed_batch(spark, checkpoint)
        if upto is None or self.latest_snapshot(spark) == upto:
            return upto
        target = f"{self.path}/{SNAPSHOTS}/upto={upto}"
        self.read_current(spark, upto).write.mode("errorifexists").parquet(target)
        return upto


def start_append(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append the rows of a stream to the Parquet table at ``path`` exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows committed to an append table (empty if nothing was written yet)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
