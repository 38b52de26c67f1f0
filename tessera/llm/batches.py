"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``limit`` bytes of text, one row at least.

    Python objects made from a slice (lists of words, for example) take many times the
    bytes of its text, so working slice by slice bounds a worker's memory.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a missing text counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_lists(texts: pa.Array, limit: int = 2 << 20) -> Iterator[list[str]]:
    """The texts of a column as lists of at most ``limit`` bytes each, one text at least."""
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), limit=limit):
        yield texts_of(part)
