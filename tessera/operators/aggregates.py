"""Mean aggregations built from mergeable partials.

Means are carried as (total, n) pairs until the last step, so partial results from
tasks, items or groups can be summed and a mean of merged groups stays exact: the
weighted mean of a genre is the sum of its movies' totals over the sum of their
counts, not an average of averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def partial_totals(df: DataFrame, keys: str | Sequence[str], value: str, total: str = "total", n: str = "n"):
    """Sum and count of the non-null ``value`` per key."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias(total), F.count(value).alias(n))


def merge_totals(df: DataFrame, keys: str | Sequence[str], total: str = "total", n: str = "n") -> DataFrame:
    """Merge (total, n) partials to coarser keys."""
    return df.groupBy(*_keys(keys)).agg(F.sum(total).alias(total), F.sum(n).alias(n))


def mean_of(total: str = "total", n: str = "n") -> Column:
    """total / n, null when n is 0 or null."""
    return F.when(F.col(n) > 0, F.col(total) / F.col(n))


def pivot_totals(
    df: DataFrame,
    keys: str | Sequence[str],
    by: Column,
    classes: Sequence[tuple[str, str]],
    value: str,
) -> DataFrame:
    """One pass, one shuffle: per key, ``<name>_total`` and ``<name>_n`` of ``value``
    for every (class value, name) in ``classes``, where ``by`` equals the class value.

    Spark's ``pivot`` would first find the distinct classes in a job of its own; with
    a fixed class list each class is a conditional sum inside a single aggregation."""
    aggs = []
    for cls, name in classes:
        picked = F.when(by == F.lit(cls), F.col(value))
        aggs += [F.sum(picked).alias(f"{name}_total"), F.count(picked).alias(f"{name}_n")]
    return df.groupBy(*_keys(keys)).agg(*aggs)
