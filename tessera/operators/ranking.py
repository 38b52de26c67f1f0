"""Top-k and ranking operators.

``top_k_per_group`` is a ``row_number`` window with a limit, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle, so each group ships at most k rows
per partition.  ``global_rank`` ranks a whole table without funnelling it through one
task: rows are range-partitioned on the order, ranked locally, and shifted by the
row counts of the earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored


def top_k_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most k rows per group in ``order``; ties beyond k are cut.  Adds ``rank`` 1..k."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def arg_max(df: DataFrame, order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` whole rows in ``order`` (a global top-n, planned as
    ``TakeOrderedAndProject``: each partition keeps n rows before they are merged)."""
    return df.orderBy(*order).limit(n)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Standard competition rank (1 + rows strictly before; equal rows share a rank)
    over the whole table, computed in parallel.

    Range partitioning sends equal sort keys to the same partition, so a partition's
    local rank plus the number of rows in all earlier partitions is the global rank.
    The rows are stored with their partition's number: boundaries are sampled, and a
    second range partitioning could draw them elsewhere.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "ranked")
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(*order)))
    ranked = local.join(offsets, "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_pid", "_offset", "_local"
    )


def nested_list(
    df: DataFrame,
    key: str,
    order_col: str,
    cols: Sequence[str],
    out: str = "items",
) -> DataFrame:
    """One row per key with its rows as an array of structs sorted by ``order_col``.

    Meant for groups already cut to a bound (e.g. a top-k), never for raw groups.
    """
    packed = F.array_sort(F.collect_list(F.struct(order_col, *cols)))
    return df.groupBy(key).agg(packed.alias(out))
