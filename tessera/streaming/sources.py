"""Stream sources: a stored table read as files arrive.

A table folder (or a single Parquet file) is read with Spark's file stream source.
Each micro-batch takes the files that appeared since the last one, so a table that is
appended to by uploads is processed in arrival order; the offsets of every batch are
logged in the checkpoint, which is what lets a restarted query resume exactly where it
stopped.  The schema is taken from the current files once, at start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_path(spark: SparkSession, path: str) -> str:
    """The path to hand to the file stream source: a folder as is; a single file as a
    glob that matches exactly that file (the source only accepts folders and globs)."""
    path = path.rstrip("/")
    if _is_file(spark, path):
        parent, _, name = path.rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def table_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet table at ``path`` as a stream of arriving files.

    The limits bound the size of one micro-batch (whole files are admitted, at least
    one per batch), so a large backlog, also under an ``availableNow`` trigger, is
    worked off in several bounded batches instead of one huge one."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(spark, path))
