"""Iterative pruning of a bipartite (user, item) graph to its k-core."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def k_core(
    pairs: DataFrame,
    left: str,
    right: str,
    min_left: int,
    min_right: int,
) -> DataFrame:
    """Keep the largest subset of distinct (left, right) pairs in which every left
    value has at least ``min_left`` right partners and every right value at least
    ``min_right`` left partners.

    Each round counts degrees on both sides (partial aggregation, so a hot key is
    combined before the shuffle), keeps pairs whose two ends are still well connected
    (semi joins), and checkpoints the survivors to the shared checkpoint folder, which
    cuts the lineage so a lost executor never replays earlier rounds.  Removing every
    under-connected pair at once reaches the same unique fixed point as removing them
    one by one.  Every round that does not stop removes at least one pair, so the loop
    ends.  Other columns of ``pairs`` are carried along.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    columns = pairs.columns
    current = pairs.checkpoint(eager=True)
    size = current.count()
    while True:
        ok_left = current.groupBy(left).agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") >= min_left)
        ok_right = current.groupBy(right).agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") >= min_right)
        kept = (
            current.join(ok_left.select(left), left, "left_semi")
            .join(ok_right.select(right), right, "left_semi")
            .select(*columns)
            .checkpoint(eager=True)
        )
        new_size = kept.count()
        current = kept
        if new_size == size:
            break
        size = new_size
    return current
