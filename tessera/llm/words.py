"""64-bit hashes of words and of sequences of words."""

from __future__ import annotations

from functools import cache
from hashlib import blake2b

import numpy as np

REMEMBERED = 250_000


class Fingerprints(dict):
    """Word to fingerprint; unknown words are hashed when they are asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_known = Fingerprints()


def fingerprints(words: list[bytes]) -> np.ndarray:
    """One 64-bit number per word; equal words have equal numbers in every worker."""
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
BLOCK = 1 << 18  # bytes hashed at a time


@cache
def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of the hashes over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what stands between spaces in an array of bytes."""
    space = np.concatenate([[True], data == 32, [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of an array of bytes, for ordered spans; equal bytes have equal hashes.

    A span's hash is a difference of two prefix sums of byte * BASE**position, divided by
    BASE**start.  Sums run over blocks, which bounds the memory for long texts.
    """
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK, side="right")))
        block = data[first : ends[j - 1]]
        size = BLOCK if len(block) <= BLOCK else len(block)
        up, down = (table(base, size + 1) for table, base in (
            (powers if size == BLOCK else powers.__wrapped__, b) for b in (BASE, pow(BASE, -1, 1 << 64))))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block + np.uint64(1)) * up[: len(block)], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mixed(out)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words, from the hashes of the words."""
    count = max(0, len(words) - width + 1)
    hashes = np.full(count, width, np.uint64)
    for i in range(width):
        hashes = (hashes ^ words[i : count + i]) * np.uint64(0x9FB21C651E98DF25)
        hashes ^= hashes >> np.uint64(29)
    return hashes
