"""Pick one row per key.

Both helpers are single aggregations (``max_by``), so Spark combines partially on the
map side before the shuffle and a hot key never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def preferred_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    prefer: Sequence[str],
    cols: Sequence[str],
) -> DataFrame:
    """One row per ``key``: the row whose ``prefer`` columns are greatest, compared in
    order, with nulls below every value.  Columns of ``cols`` that are not in
    ``prefer`` break remaining ties so the choice is deterministic."""
    keys = _as_list(key)
    order_cols = list(prefer) + [c for c in cols if c not in prefer]
    chosen = F.max_by(F.struct(*cols), F.struct(*order_cols)).alias("_chosen")
    return df.groupBy(*keys).agg(chosen).select(*keys, "_chosen.*")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` value (e.g. a line number)."""
    return preferred_per_key(df, key, [order], cols)
