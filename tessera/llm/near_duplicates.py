"""Groups of nearly equal documents by compressed MinHash registers.

A document is the set of its word shingles.  For each of a number of hash functions the
smallest hash over the set is kept in 16 bits: its leading zeros and the ten bits after
them.  Documents that agree in a whole band of such registers become candidates, an
estimate corrected for accidental agreement drops hopeless pairs, and full shingle sets
confirm the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, texts_of
from tessera.llm.components import connected_components
from tessera.llm.words import sequence_hashes, span_hashes, word_spans
from tessera.session import stored
from tessera.sources.tables import read_table

REGISTERS = 128
BAND = 4  # registers per band: documents at 0.8 then share a band in all but 1 of 10**7 cases
MANTISSA = 10
_random = np.random.default_rng(17)
MULTIPLIERS = _random.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, REGISTERS, np.uint32)

#: What becomes of each byte: A-Z turn into a-z, white space into spaces.
SIGNS = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``width`` words.

    A-Z count as a-z, words stand between ASCII white space, and a shorter text is one
    shingle.
    """
    data = np.frombuffer(text.encode().translate(SIGNS), np.uint8)
    words = span_hashes(data, *word_spans(data))
    return np.unique(sequence_hashes(words, min(width, len(words)))) if len(words) else words


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash under each hash function."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(narrow), 2048):
        np.minimum(least, ((narrow[i : i + 2048, None] ^ OFFSETS) * MULTIPLIERS).min(axis=0), out=least)
    exponent = np.frexp(least.astype(np.float64))[1]
    behind = (least.astype(np.uint64) << (33 - exponent).astype(np.uint64)) & np.uint64(0xFFFFFFFF)
    return ((32 - exponent) << MANTISSA | (behind >> np.uint64(32 - MANTISSA)).astype(np.int64)).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs from their registers (one row each) and set sizes.

    Registers of unrelated sets agree by accident when their minima have the same number
    of leading zeros and the same mantissa; the share expected of that is taken out.
    """
    zeros = np.arange(33)
    shares = [(1 - 0.5 ** (zeros + 1)) ** n[:, None] - (1 - 0.5**zeros) ** n[:, None] for n in (size_a, size_b)]
    accident = (shares[0] * shares[1]).sum(axis=1) / (1 << MANTISSA)
    return ((a == b).mean(axis=1) - accident) / (1 - accident)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, digest, registers) of every row; equal sets have equal
    digests."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = [shingle_set(text, width) for text in texts_of(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "digest", "registers"])

    return docs.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, digest binary, registers binary")


def compared(pairs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b, size, linked, differences) of the ``pairs`` (a, b, several) on their full shingle sets.

    ``size`` is that of b, ``differences`` are the shingles that only one of both has.  Where
    no third set is around, only links matter: pairs whose registers rule one out are
    dropped before their texts are read, and no differences are returned.
    """
    margin = 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5  # five standard errors

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                     for c in ("registers_a", "registers_b")]
            sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            several = batch.column("several").to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(several | (estimated_similarity(*signs, *sizes) >= percent / 100 - margin))
            linked, differences = [], []
            for i in rows.tolist():
                a = batch.column("a")[i].as_py()
                if last[0] != a:
                    last = a, shingle_set(batch.column("text_a")[i].as_py(), width)
                other = shingle_set(batch.column("text_b")[i].as_py(), width)
                apart = np.setxor1d(last[1], other, assume_unique=True)
                # Twice the shared shingles against twice the union.
                both = len(last[1]) + len(other)
                linked.append(100 * (both - len(apart)) >= percent * (both + len(apart)))
                differences.append(apart.view(np.int64) if several[i] else apart[:0].view(np.int64))
            own = batch.take(pa.array(rows))
            ends = np.cumsum([0, *map(len, differences)]).astype(np.int32)
            flat = np.concatenate(differences) if differences else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [own.column("a"), own.column("b"), own.column("size_b"), pa.array(linked, pa.bool_()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["a", "b", "size", "linked", "differences"])

    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"size_{side}", f"registers_{side}", f"text_{side}"), side)
    return pairs.mapInArrow(compare, "a long, b long, size long, linked boolean, differences array<long>")


def pairs_with_common_differences(told: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets in different ``groups`` (node, group) that may still be linked.

    ``told`` has what ``compared`` says of all sets and their pivots.  A set without a link to
    its pivot can only be linked to one that differs from the pivot in the same way: every
    common difference is one less between the two.  How many they need follows from their
    sizes.  So if both list their differences in one order, rare ones first, and leave off
    as many at the end as they need in common, less one, they still meet in the rest.
    """
    rest = 100 - percent
    rows = told.select("a", "b", "size", "linked", F.size("differences").alias("count"), F.explode("differences").alias("shingle"))
    rows = rows.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("a", "shingle"))).where("holders > 1")
    own = Window.partitionBy("a", "b")
    common = F.count(F.lit(1)).over(own)
    # Differences that nobody else has come first, but needn't be listed.
    rows = rows.withColumn("left", common - F.row_number().over(own.orderBy("holders", "shingle")) + 1)
    # A link's sets differ in at most rest / (100 + percent) of the sum of their sizes, and the
    # larger one has at most 100 / percent of the other's size.
    rows = rows.where(f"linked or {percent} * left >= {percent} * count - {rest} * size")
    rows = rows.select(F.xxhash64("a", "shingle").alias("key"), F.col("b").alias("node"), "size", "linked", "count", "left")
    rows = rows.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    asking = rows.where("not linked").select("key", *(F.col(c).alias(f"own_{c}") for c in ("node", "size", "count", "left", "group")))
    near = (F.col("group") != F.col("own_group")) & (F.col("linked") | (F.col("node") > F.col("own_node")))
    near &= F.expr(f"{2 * (100 + percent)} * least(left, own_left) >= {100 + percent} * (count + own_count) - {rest} * (size + own_size)")
    met = rows.join(asking, "key").where(near)
    return met.select(F.least("node", "own_node").alias("a"), F.greatest("node", "own_node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles have at least that
    Jaccard ``similarity``; ``component_id`` is the smallest id that links reach, and the
    document with that id is ``kept``.  Missing, empty and blank texts have no shingles
    and are linked with nothing.  Rows without an id join the group of an equal text, and
    are kept if there is none.  Other columns are ignored.

    Equal sets are one node, so copies cost nothing further.  Members of a band are not
    paired with each other but only with its pivot, the member that shares most bands with
    others, which links nearly all that belong together.  What is left are sets without a
    link to the pivot; they meet others by the differences from it that they have in common.
    """
    percent = round(100 * similarity)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    signed = stored(signatures(source, width), "signatures")
    nodes = (signed.where("doc_id is not null and n_shingles > 0").groupBy("digest")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("node"), F.first("n_shingles").alias("size"),
                  F.first("registers").alias("registers"))
             .select("digest", F.col("node.doc_id").alias("node"), "node.text_hash", "size", "registers"))
    nodes = stored(nodes, "distinct-sets")

    keys = [F.xxhash64(F.lit(i), F.substring("registers", 2 * i + 1, 2 * BAND)) for i in range(0, REGISTERS, BAND)]
    bands = nodes.select("node", F.explode(F.array(*keys)).alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(bands.join(shared, "band"), "bands")
    weights = members.groupBy("node").agg(F.sum("members").alias("weight"))
    members = stored(members.join(weights, "node"), "weighted-bands")
    pivots = members.groupBy("band").agg(F.max(F.struct("weight", "node")).alias("pivot")).select("band", F.col("pivot.node").alias("a"))
    pairs = members.join(pivots, "band").where("node <> a")
    pairs = pairs.groupBy("a", F.col("node").alias("b")).agg(F.max(F.col("members") > 2).alias("several"))

    candidates = nodes.join(members.select("node").distinct(), "node").select(F.col("node").alias("doc_id"), "text_hash", "size", "registers")
    texts = source.join(candidates, ["doc_id", "text_hash"])
    sets = stored(texts.select("doc_id", "size", "registers", "text").dropDuplicates(["doc_id", "size", "registers"]), "candidates")

    told = stored(compared(pairs, sets, width, percent), "compared-with-pivots")
    links = told.where("linked").select("a", "b")
    groups = connected_components(links).toDF("node", "group")
    pairs = pairs_with_common_differences(told, groups, percent).withColumn("several", F.lit(False))
    more = stored(compared(pairs, sets, width, percent).where("linked").select("a", "b"), "links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more)).toDF("node", "group")

    found = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("group", "node").alias("component_id"))
    alone = F.coalesce("component_id", "doc_id")
    return signed.drop("registers", "text_hash").join(found, "digest", "left").select(
        "doc_id", "n_shingles", alone.alias("component_id"),
        F.coalesce(F.col("doc_id") == alone, alone.isNull()).alias("kept"))


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
