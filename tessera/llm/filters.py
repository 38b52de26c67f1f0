"""A compact filter that tells which hashes may belong to a set.

The filter has a bounded size and is sent to every worker.  What it lets through by
mistake costs time later on; it never holds back a member, so results don't depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIXES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class HashFilter:
    """``bits`` has a power of two of 64-bit words; a member's bit is set once per mix."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.shift = bits, np.uint64(64 - (64 * len(bits)).bit_length() + 1)

    def slots(self, hashes: np.ndarray, mix: np.uint64) -> np.ndarray:
        return (hashes.view(np.uint64) * mix) >> self.shift

    def members(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may belong to the set."""
        left = np.arange(len(hashes))
        for mix in MIXES:
            slots = self.slots(hashes[left], mix)
            left = left[(self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return left


def hash_filter(hashes: DataFrame, largest: int = 1 << 28) -> HashFilter:
    """The filter of a table with the single column ``hash`` (long).

    It takes 32 to 64 bits per row and ``largest`` bits at most, beyond which more hashes
    pass by mistake.  Workers turn hashes into bits, Spark joins these, and the driver gets
    one number per 64 bits.
    """
    size = min(largest, 1 << max(16, (32 * hashes.count()).bit_length()))
    empty = HashFilter(np.zeros(size // 64, np.uint64))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("hash").to_numpy(zero_copy_only=False)
            slots = np.concatenate([empty.slots(own, mix) for mix in MIXES])
            bits = np.uint64(1) << (slots & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], ["word", "bits"])

    found = hashes.mapInArrow(set_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return empty
