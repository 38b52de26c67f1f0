"""Removal of passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash.  Spark brings equal hashes
together, the document with the smallest id keeps its copy, and in all others the repeated
windows merge into the longest intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_lists, text_slices, texts_of
from tessera.llm.words import fingerprints
from tessera.sources.tables import read_table

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` consecutive words, from the words' fingerprints.

    Window i is the sum of word[i + j] * BASE**j modulo 2**64: a difference of two prefix
    sums, divided by BASE**i.
    """
    n = len(words)
    if n < width:
        return np.empty(0, np.uint64)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, BASE)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers, dtype=np.uint64)])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - width, inverse)]), dtype=np.uint64)
    hashes = (sums[width:] - sums[:-width]) * back
    # The low bits of such sums are weak; spread the high ones over them.
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins intervals (document number, start, end) of words that overlap or touch."""
    if not len(docs):
        return docs, starts, ends
    # On one line, where every document has a stretch of its own.
    line = docs.astype(np.int64) << 32
    order = np.argsort(line + starts)
    starts, reach = (line + starts)[order], np.maximum.accumulate((line + ends)[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    starts, ends = starts[new], reach[np.append(new[1:], len(starts)) - 1]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def later_copies(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Marks the windows whose hash also belongs to a smaller id."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.flatnonzero(np.append(same, False) | np.append(False, same))
    out = np.zeros(len(hashes), bool)
    if len(repeated):
        rows, keys = order[repeated], ordered[repeated]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        smallest = np.minimum.reduceat(ids[rows], heads)
        out[rows] = ids[rows] > np.repeat(smallest, np.diff(np.append(heads, len(rows))))
    return out


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as four planes of bytes; small numbers then compress to one byte each."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class Chunk:
    """Windows of the documents that one task has read since it last sent some on."""

    def __init__(self, width: int):
        self.width, self.size = width, 0
        self.ids, self.texts, self.hashes = [], [], []

    def add(self, doc_id: int, text_hash: int, words: np.ndarray) -> None:
        hashes = window_hashes(words, self.width)
        if len(hashes):
            self.ids.append(doc_id)
            self.texts.append(text_hash)
            self.hashes.append(hashes)
            self.size += len(hashes)

    def rows(self, buckets: int, turn: int) -> Iterator[tuple]:
        """One row per bucket of hashes, and one with the intervals already known.

        Of the windows that repeat within the chunk, only those of the smallest id go on,
        so a passage shared by a large part of all documents adds little to its bucket.
        """
        lengths = np.array([len(h) for h in self.hashes])
        doc = np.repeat(np.arange(len(lengths)), lengths)
        start = np.arange(self.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hashes = np.concatenate(self.hashes)
        ids, texts = np.array(self.ids, np.int64), np.array(self.texts, np.int32)
        copies = later_copies(hashes, ids[doc])
        d, a, b = merged(doc[copies], start[copies], start[copies] + self.width)
        if len(d):
            yield turn % buckets, b"", ids[d].tobytes(), texts[d].tobytes(), b"", planes(a), planes(b)
        doc, start, hashes = doc[~copies], start[~copies], hashes[~copies]
        bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(edges)):
            own = order[edges[k] : edges[k + 1]]
            d = doc[own]
            heads = np.flatnonzero(np.append(True, d[1:] != d[:-1]))
            counts = np.diff(np.append(heads, len(d)))
            steps = np.diff(start[own], prepend=0)
            steps[heads] = start[own][heads]
            yield int(k), hashes[own].tobytes(), ids[d[heads]].tobytes(), texts[d[heads]].tobytes(), planes(counts), planes(steps), b""


WINDOWS = "bucket int, hashes binary, ids binary, texts binary, counts binary, starts binary, ends binary"
INTERVALS = "part int, ids binary, texts binary, starts binary, ends binary"
REPEATS = "doc_id long, text_hash int, starts binary, ends binary"


def merged_by_row(ids: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Joins intervals of rows of documents, each row known by its id and text hash."""
    order = np.lexsort((texts, ids))
    ids, texts = ids[order], texts[order]
    row = np.cumsum(np.append(False, (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]))) if len(ids) else order
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(ids) else order
    row, starts, ends = merged(row, starts[order].astype(np.int64), ends[order].astype(np.int64))
    return ids[heads][row], texts[heads][row], starts, ends


def repeated_intervals(docs: DataFrame, width: int, buckets: int, chunk_windows: int) -> DataFrame:
    """Intervals of words to remove, one row (doc_id, text_hash, starts, ends) per row of
    ``docs`` that has any."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int32()), *((c.split()[0], pa.binary()) for c in WINDOWS.split(", ")[1:])])
        chunk, turn = Chunk(width), 0
        # Rows leave in small batches: each of them can be large.
        def send():
            rows = list(chunk.rows(buckets, turn))
            for i in range(0, len(rows), 64):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows[i : i + 64]), schema)], schema=schema)
        for batch in batches:
            for part in text_slices(batch):
                keys = zip(part.column("doc_id").to_pylist(), part.column("text_hash").to_pylist())
                for (doc_id, text_hash), text in zip(keys, texts_of(part)):
                    chunk.add(doc_id, text_hash, fingerprints(text.encode().split()))
                if chunk.size >= chunk_windows:
                    yield from send()
                    chunk, turn = Chunk(width), turn + 1
        if chunk.size:
            yield from send()

    def find_repeats(key: tuple, table: pa.Table) -> pa.Table:
        hashes, ids, texts, starts, known = [], [], [], [], []
        for row in table.to_pylist():
            own, own_texts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["texts"], np.int32)
            if row["ends"]:
                known.append((own, own_texts, from_planes(row["starts"]), from_planes(row["ends"])))
                continue
            counts = from_planes(row["counts"])
            steps = np.cumsum(from_planes(row["starts"]), dtype=np.int64)
            heads = np.cumsum(counts) - counts
            before = np.where(heads > 0, steps[heads - 1], 0)
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            ids.append(np.repeat(own, counts))
            texts.append(np.repeat(own_texts, counts))
            starts.append(steps - np.repeat(before, counts))
        parts = []
        if hashes:
            ids, texts, starts = map(np.concatenate, (ids, texts, starts))
            own = np.flatnonzero(later_copies(np.concatenate(hashes), ids))
            parts.append((ids[own], texts[own], starts[own], starts[own] + width))
        # Windows of one row that touch in this bucket leave as one interval.
        ids, texts, starts, ends = merged_by_row(*map(np.concatenate, zip(*parts, *known)))
        part = (ids.view(np.uint64) * BASE >> np.uint64(32)) % np.uint64(buckets)
        rows = [(int(k), ids[own].tobytes(), texts[own].tobytes(), planes(starts[own]), planes(ends[own]))
                for k in np.unique(part) for own in [np.flatnonzero(part == k)]]
        return pa.table({c.split()[0]: pa.array([r[i] for r in rows], pa.binary() if i else pa.int32())
                         for i, c in enumerate(INTERVALS.split(", "))})

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        columns = [np.concatenate([read(v) for v in table.column(c).to_pylist()]) for c, read in (
            ("ids", lambda v: np.frombuffer(v, np.int64)), ("texts", lambda v: np.frombuffer(v, np.int32)),
            ("starts", from_planes), ("ends", from_planes))]
        ids, texts, starts, ends = merged_by_row(*columns)
        edges = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1]), [True]]))
        pack = lambda v: pa.array([v[a:b].astype("<u4").tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        return pa.table({"doc_id": ids[edges[:-1]], "text_hash": texts[edges[:-1]], "starts": pack(starts), "ends": pack(ends)})

    repeats = docs.mapInArrow(hash_windows, WINDOWS).groupBy("bucket").applyInArrow(find_repeats, INTERVALS)
    return repeats.groupBy("part").applyInArrow(gather, REPEATS)


def bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Buckets of hashes, so that each gets the windows of about ``bucket_bytes`` of text;
    at least one per shuffle partition, so that all of them have work."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bucket_bytes))


def remove_repeats(
    docs: DataFrame, width: int = 50, chunk_windows: int = 2_000_000, bucket_bytes: int = 12_000_000,
) -> DataFrame:
    """(document, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    ``document`` is the row with all its columns.  Words are what stands between ASCII
    white space.  A word is removed if a window of ``width`` words that covers it also
    starts in a document with a smaller id; ``kept`` is the other words, joined by single
    spaces.  Windows are compared on the given texts, so the order of removal is
    irrelevant.  A missing or empty text has no words.  Rows that share an id never remove
    words from each other; rows without an id come after all others.

    The hash of a window has 64 bits.  ``chunk_windows`` bounds the memory of a task that
    reads texts, ``bucket_bytes`` that of one that compares hashes, however large the input.
    """
    buckets = bucket_count(docs, bucket_bytes)
    keys = [F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), F.hash("text").alias("text_hash")]
    found = repeated_intervals(docs.select(*keys, "text"), width, buckets, chunk_windows)

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def remove(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        out, intervals = [], zip(starts.to_pylist(), ends.to_pylist())
        for part in text_lists(texts):
            for text, (first, last) in zip(part, intervals):
                words = text.encode().split()
                n = len(words)
                if first:
                    rest, at = [], 0
                    for a, b in zip(*(np.frombuffer(x, "<u4").tolist() for x in (first, last))):
                        rest += words[at:a]
                        at = b
                    words = rest + words[at:]
                out.append((n, n - len(words), b" ".join(words).decode()))
        columns = [pa.array([o[i] for o in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    keyed = docs.select(*keys, F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    joined = keyed.join(found, ["doc_id", "text_hash"], "left")
    return joined.select("document", remove("document.text", "starts", "ends").alias("result")).select("document", "result.*")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
