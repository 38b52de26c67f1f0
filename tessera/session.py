"""Spark session construction and the shared scratch location.

Jobs that cut lineage (iterative algorithms) or keep streaming state write to the
folder the cluster names in ``spark.checkpoint.dir``, or below the warehouse where that
is unset.  The folder must be on a file system every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each batch's state changes, not a snapshot of the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


MIB = 1 << 20


def scale_settings(
    input_bytes: int,
    total_cores: int,
    partition_bytes: int = 256 * MIB,
) -> dict[str, str]:
    """Settings that keep every task's input near ``partition_bytes`` at a given size.

    The shuffle starts with about one partition per ``partition_bytes`` of input (at
    least two waves of the cluster's cores) and adaptive execution merges the small
    ones after each stage, so the same setting serves the large scans and the small
    aggregated tails.  A partition is counted as skewed above twice the target and
    split, which is what keeps a key holding a large share of the rows (a hot movie or
    user) from landing in one task.
    """
    wanted = -(-input_bytes // partition_bytes)
    partitions = max(2 * total_cores, wanted)
    size = f"{partition_bytes // MIB}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * partition_bytes // MIB}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }


def build_session(
    app_name: str = "tessera",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).  When
    neither is set, a folder below ``spark.sql.warehouse.dir`` is used and registered:
    the warehouse is storage that every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor or a second use rereads the files instead of
    repeating the work.  The columns and their types stay as they are.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
