"""Packing tokenized documents into sequences of a fixed length, best fit first.

Documents longer than a sequence are cut; every piece then looks for the fullest open
sequence that still has room for it.  This runs in rounds: all lengths that wait find
their successor among the gaps, the longest are served first where several want the same
gap, the gaps shrink, and the next round begins.  Pieces of one length are
interchangeable, as are sequences with equal gaps, so a round works on runs (a length and
how many have it).  There are never more runs than the sequence length, however many
documents there are; ranking the pieces of a length and looking up their places is left
to Spark.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, texts_of
from tessera.llm.encoders import ByteEncoder, kept
from tessera.session import stored
from tessera.sources.tables import read_table


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece of each document, with its task and its rank among that task's
    pieces of the same length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept((tokenizer,), lambda: ByteEncoder(tokenizer))
        task, seen, end = TaskContext.get().partitionId(), defaultdict(int), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                out, source, ids = [], [], []
                for i, text in enumerate(texts_of(part)):
                    data = encoder.ids(text).astype("<u4", copy=False).tobytes() + end
                    n = len(data) // 4
                    start, stop = 0, (n - 1) % capacity + 1
                    piece = 0
                    while start < n:
                        own = data[4 * start : 4 * stop]
                        out.append((piece, start, stop - start, zlib.crc32(own), task, seen[stop - start]))
                        seen[stop - start] += 1
                        source.append(i)
                        if with_ids:
                            ids.append(np.frombuffer(own, "<i4"))
                        piece, start, stop = piece + 1, stop, stop + capacity
                columns = np.array(out, np.int64).T
                arrays = [part.column("doc_id").take(pa.array(source)), *map(pa.array, columns)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
                arrays[1] = arrays[1].cast(pa.int32())
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, rank long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def best_fit(waiting: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``waiting`` pieces (length: how many) as runs.

    A run (length, rank, count, sequence, offset) puts the pieces of that length ranked
    ``rank`` onwards into as many consecutive sequences, each at ``offset``.
    """
    waiting = {length: n for length, n in waiting.items() if n}
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences that have it
    places, opened = [], 0

    def place(length: int, gap: int, open_runs: list, shrunk: dict) -> None:
        """Fill open sequences of one gap with pieces of one length until either runs out."""
        while open_runs and waiting.get(length):
            first, count = open_runs.pop()
            n = min(count, waiting[length])
            places.append((length, ranks[length], n, first, capacity - gap))
            ranks[length] += n
            waiting[length] -= n
            if n < count:
                open_runs.append((first + n, count - n))
            if gap > length:
                shrunk[gap - length].append((first, n))
        if not waiting.get(length):
            waiting.pop(length, None)

    while waiting:
        sizes, claims, unplaced = sorted(gaps), defaultdict(list), []
        for length in sorted(waiting, reverse=True):
            at = bisect_left(sizes, length)
            if at < len(sizes):
                claims[sizes[at]].append(length)
            else:
                unplaced.append(length)
        shrunk: dict[int, list] = defaultdict(list)
        if unplaced:
            # Pieces over half a sequence never share one; of the others, the longest open new ones.
            for length in [n for n in unplaced if 2 * n > capacity] or unplaced[:1]:
                n = -(-waiting[length] // (capacity // length))
                fresh = [(opened, n)]
                opened += n
                place(length, capacity, fresh, shrunk)
        else:
            for gap, lengths in claims.items():
                for length in lengths:
                    place(length, gap, gaps[gap], shrunk)
        for gap, runs in shrunk.items():
            gaps.setdefault(gap, []).extend(runs)
        gaps = {gap: runs for gap, runs in gaps.items() if runs}
    return places


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32, sequence_id, offset, and with ``with_ids`` its token ids.  Each
    document ends with ``end_id``; a missing or empty text is that token alone.  Only
    documents longer than ``capacity`` are cut, so that all pieces but the first are full.
    Repeated rows are packed each; other columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id, with_ids), "packing")
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(best_fit(totals, capacity) or [(0, 0, 0, 0, 0)], np.int64)
    runs = docs.sparkSession.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = runs.value.T
        starts = {n: np.searchsorted(length, [n, n + 1]) for n in np.unique(length).tolist()}
        for batch in batches:
            own = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() + batch.column("before").to_numpy()
            run = np.zeros(len(own), np.int64)
            for n in np.unique(own).tolist():
                a, b = starts[n]
                run[own == n] = a + np.searchsorted(first[a:b], rank[own == n], side="right") - 1
            placed = {"sequence_id": sequence[run] + rank - first[run], "offset": offset[run]}
            columns = {name: batch.column(name) for name in kept_columns} | {k: pa.array(v) for k, v in placed.items()}
            yield pa.RecordBatch.from_pydict(columns)

    kept_columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept_columns)
    placed = pieces.join(offsets, ["length", "task"]).mapInArrow(look_up, f"{schema}, sequence_id long, offset long")
    return placed.select(*kept_columns[:5], "sequence_id", "offset", *kept_columns[5:])


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of at most 1024 byte-level BPE tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer, with_ids=False)
