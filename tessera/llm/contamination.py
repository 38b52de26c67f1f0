"""Finding passages of benchmarks in a corpus.

Both sides are winnowed: of all hashes of a few consecutive words within a window, the
smallest is its fingerprint.  Equal windows have equal fingerprints, so no shared passage of
a window's length goes unseen.  Documents are scanned once; where a fingerprint of theirs
also occurs in a benchmark, the window's full text decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, texts_of
from tessera.llm.filters import hash_filter
from tessera.llm.words import sequence_hashes, span_hashes, word_spans
from tessera.session import stored
from tessera.sources.tables import read_table

GRAM = 5  # words per hash, of which a window's smallest is its fingerprint
#: What becomes of each byte: A-Z turn into a-z; digits, letters and non-ASCII characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class Words:
    """The words of several texts in a row, with the number of the text each belongs to."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode() for t in texts]
        self.data = b" ".join(encoded).translate(LETTERS)
        letters = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = word_spans(letters)
        self.hashes = span_hashes(letters, self.starts, self.ends)
        self.text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), self.starts, side="right")
        self.counts = np.bincount(self.text, minlength=len(texts))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every window of ``length`` words of one text."""
        gram = min(GRAM, length)
        grams = sequence_hashes(self.hashes, gram)
        count = max(0, len(self.hashes) - length + 1)
        prints = grams[:count].copy()
        for i in range(1, length - gram + 1):
            np.minimum(prints, grams[i : count + i], out=prints)
        first = np.flatnonzero(self.text[:count] == self.text[length - 1 :])
        return first, prints[first].view(np.int64)

    def window(self, first: int, length: int) -> str:
        """A window's words, joined by single spaces."""
        return b" ".join(self.data[self.starts[first] : self.ends[first + length - 1]].split()).decode()


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """(item_id, length, fingerprint, window) of all windows of the items' texts; an item
    with fewer than ``length`` words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(texts_of(part))
                rows = []
                for n in range(1, length + 1):
                    first, prints = words.windows(n)
                    own = np.flatnonzero((words.counts[words.text[first]] == n) | (n == length))
                    rows += [(words.text[f], n, p, words.window(f, n)) for f, p in zip(first[own].tolist(), prints[own].tolist())]
                source, *columns = zip(*rows) if rows else ([], [], [], [])
                arrays = [part.column("item_id").take(pa.array(source, pa.int64())),
                          *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.string())))]
                yield pa.RecordBatch.from_arrays(arrays, ["item_id", "length", "fingerprint", "window"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, length int, fingerprint long, window string")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, n_words, windows, items) for every row of ``docs`` (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.
    ``windows`` lists as (start, end), in words, where ``length`` consecutive words of a
    text of ``benchmark`` (item_id, text) occur; ``items`` has the ids of the items they
    come from, without repeats.  A shorter item has to occur as a whole.  Missing texts and
    texts without words have no windows.  Windows of items without an id count, but name no
    item.  Repeated rows are judged each; other columns are ignored.
    """
    tests = stored(benchmark_windows(benchmark, length), "benchmark-windows")
    lengths = [row.length for row in tests.select("length").distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(hash_filter(tests.select(F.col("fingerprint").alias("hash")).distinct()))
    window = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch):
                words = Words(texts_of(part))
                found: list[list] = [[] for _ in range(part.num_rows)]
                before = np.cumsum(words.counts) - words.counts
                for n in lengths:
                    first, prints = words.windows(n)
                    own = known.value.members(prints)
                    for f, p in zip(first[own].tolist(), prints[own].tolist()):
                        text = words.text[f]
                        start = f - before[text]
                        found[text].append((start, start + n, p, words.window(f, n)))
                rows = [[dict(zip(("start", "end", "fingerprint", "window"), w)) for w in ws] or None for ws in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), pa.array(words.counts), pa.array(rows, pa.list_(window))],
                    ["row", "doc_id", "n_words", "found"])
                row += part.num_rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_words long, found array<struct<start:int,end:int,fingerprint:long,window:string>>"
    scanned = stored(docs.select("doc_id", "text").mapInArrow(scan, schema), "scanned-documents")
    likely = scanned.where("found is not null").select("row", F.inline("found"))
    sources = tests.groupBy("fingerprint", "window").agg(F.collect_set("item_id").alias("items"))
    hits = likely.join(sources, ["fingerprint", "window"]).groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    none = lambda column: F.coalesce(column, F.array().cast(hits.schema[column].dataType))
    return scanned.join(hits, "row", "left").select("doc_id", "n_words", none("windows").alias("windows"), none("items").alias("items"))


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of ten words or more that a
    benchmark item holds too, and from how many items they come."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    # Windows come in order: each adds the words behind the furthest end so far.
    add = lambda done, w: F.struct((done["n"] + F.greatest(F.lit(0), w["end"] - F.greatest(w["start"], done["reach"]))).alias("n"),
                                   F.greatest(done["reach"], w["end"]).alias("reach"))
    hit = F.aggregate("windows", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), add, lambda done: done["n"].cast("long"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("windows") > 0).alias("contaminated"))
