"""Mining fixed phrases from a corpus by how often they occur.

Only frequent phrases matter, but most of those in a text are rare.  So phrases are first
counted by slot: a hash puts each into one of 2**32 slots, and what lies in a slot with too
few occurrences is rare.  Slots are small to send, and for each length of phrases there are
never more of them than words in the texts.  That is done for words and pairs, then for longer phrases, of which only
those made of frequent pairs are counted.  What is left is counted again by its words, which
takes out rare phrases that shared a slot, so that slots decide no count.

Both times, counts are packed by part, a range of slots: one row holds all that a piece of
work has found in a part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices
from tessera.llm.filters import HashFilter, hash_filter
from tessera.llm.words import sequence_hashes, span_hashes
from tessera.operators.ranking import top_k_per_group
from tessera.session import stored
from tessera.sources.tables import read_table

#: What becomes of each byte: A-Z turn into a-z, a tab into a space, and marks that end a piece into line ends.
SIGNS = bytes(b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


PART = 24  # bits of a slot's place within its part
HELD = 1 << 22  # slots that a task holds before it packs them; a quarter as many phrases


def language_hash(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))


class Tokens:
    """The words of texts of one language as numbers; ``stop`` stands between pieces."""

    def __init__(self, texts: list[str]):
        data = b". " + "\n".join(texts).encode().translate(SIGNS).replace(b"\n", b" . ") + b" ."
        text = pa.StringArray.from_buffers(1, pa.py_buffer(np.array([0, len(data)], np.int32)), pa.py_buffer(data))
        coded = pc.ascii_split_whitespace(text).flatten().dictionary_encode()
        self.words, self.codes, self.stop = coded.dictionary, coded.indices.to_numpy().astype(np.int64), 0

    def hashes(self) -> np.ndarray:
        """One hash per word in the order of the texts."""
        offsets, data = (np.frombuffer(self.words.buffers()[i], kind) for i, kind in ((1, np.int32), (2, np.uint8)))
        offsets = offsets[: len(self.words) + 1].astype(np.int64)
        return span_hashes(data, offsets[:-1], offsets[1:])[self.codes]

    def places(self, widths: Iterable[int], lang: str, pairs: HashFilter | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per width, where phrases start whose ``pairs`` may all be frequent, and their slots."""
        hashes, word = self.hashes(), self.codes != self.stop

        def slots(at: np.ndarray, width: int) -> np.ndarray:
            return ((sequence_hashes(hashes, width)[at] ^ language_hash(lang)) >> np.uint64(32)).astype(np.uint32)

        linked = word[1:] & word[:-1]
        if pairs:
            at = np.flatnonzero(linked)
            linked[:] = False
            linked[at[pairs.members(slots(at, 2).astype(np.uint64))]] = True
        gaps = np.cumsum(np.append(0, ~linked))
        for width in widths:
            starts = max(0, len(word) - width + 1)
            at = np.flatnonzero(word[:starts] & (gaps[width - 1 :] == gaps[:starts]))
            yield at, slots(at, width)

    def counted(self, at: np.ndarray, width: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """The distinct phrases that start ``at`` some places: the first place, the words and the count of each."""
        same = self.codes[at]
        for i in range(1, width):
            same = np.unique(same * len(self.words) + self.codes[at + i], return_inverse=True)[1]
        _, first, counts = np.unique(same, return_index=True, return_counts=True)
        words = [self.words.take(pa.array(self.codes[at[first] + i])) for i in range(width)]
        return first, pc.binary_join_element_wise(*words, " "), counts


def tokens_by_language(batches: Iterable[pa.RecordBatch], chunk: int) -> Iterator[tuple[str, Tokens]]:
    """The texts of (lang, text), about ``chunk`` characters at a time."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for part in text_slices(batch):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                waiting[lang].append(text)
                size += len(text)
            if size >= chunk:
                yield from ((lang, Tokens(texts)) for lang, texts in waiting.items())
                waiting, size = defaultdict(list), 0
    yield from ((lang, Tokens(texts)) for lang, texts in waiting.items())


def frequent_slots(docs: DataFrame, widths: range, pairs: HashFilter | None, least: int, chunk: int, most: int = HELD) -> HashFilter:
    """The slots in which phrases of some ``widths`` occur ``least`` times or more."""
    known = docs.sparkSession.sparkContext.broadcast(pairs)

    def packed(slots: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(slots), return_counts=True)
        parts, first = np.unique(found >> np.uint32(PART), return_index=True)
        ends = pa.py_buffer(np.append(first, len(found)).astype(np.int32) * 4)
        # More than ``least`` makes no difference, and sums stay small.
        columns = [pa.py_buffer(x.astype(np.uint32)) for x in (found, np.minimum(counts, least))]
        columns = [pa.Array.from_buffers(pa.binary(), len(parts), [None, ends, x]) for x in columns]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *columns], ["part", "slots", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for lang, tokens in tokens_by_language(batches, chunk):
            held += [slots for _, slots in tokens.places(widths, lang, known.value)]
            if sum(map(len, held)) >= most:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << PART, np.uint32)
        for batch in batches:
            reached = []
            for slots, counts in zip(batch.column("slots"), batch.column("counts")):
                slots, counts = (np.frombuffer(x.as_buffer(), np.uint32) for x in (slots, counts))
                place = slots & np.uint32((1 << PART) - 1)
                before = totals[place]
                totals[place] = after = before + counts
                reached.append(slots[(before < least) & (after >= least)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(reached).astype(np.int64))], ["hash"])

    counts = docs.mapInArrow(gather, "part int, slots binary, counts binary")
    return hash_filter(stored(counts.groupBy("part").applyInArrow(add_up, "hash long"), "phrase-slots"))


def summed(tables: list[pa.Table]) -> pa.Table:
    """The rows of some tables, equal ones once with the sum of their ``n``."""
    table = pa.concat_tables(tables)
    keys = [name for name in table.column_names if name != "n"]
    return table.group_by(keys, use_threads=False).aggregate([("n", "sum")]).select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def phrase_counts(docs: DataFrame, known: list[HashFilter], least: int, chunk: int, most: int = HELD // 4) -> DataFrame:
    """(lang, phrase, n) of all phrases that occur ``least`` times; the empty one stands for all words.

    ``known`` has the frequent slots for phrases of one word, of two words and so on.
    """
    known = docs.sparkSession.sparkContext.broadcast(known)

    def table(lang: str, parts: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.Table:
        columns = [pa.array([lang] * len(parts), pa.string()), pa.array(parts.astype(np.int32)), phrases, pa.array(counts.astype(np.int64))]
        return pa.table(columns, ["lang", "part", "phrase", "n"])

    def packed(found: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = found.group_by(["lang", "part"], use_threads=False).aggregate([("phrase", "list"), ("n", "list")])
        yield from rows.select(["lang", "part", "phrase_list", "n_list"]).rename_columns(["lang", "part", "phrases", "counts"]).to_batches()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for lang, tokens in tokens_by_language(batches, chunk):
            held.append(table(lang, np.zeros(1), pa.array([""]), np.array([np.sum(tokens.codes != tokens.stop)])))
            widths = range(1, len(known.value) + 1)
            for width, (at, slots) in zip(widths, tokens.places(widths, lang, known.value[1])):
                likely = known.value[width - 1].members(slots.astype(np.uint64))
                first, phrases, counts = tokens.counted(at[likely], width)
                held.append(table(lang, slots[likely][first] >> np.uint32(PART), phrases, counts))
            if sum(map(len, held)) >= most:
                held = [summed(held)]
                if len(held[0]) >= most // 2:
                    yield from packed(held.pop())
        if held:
            yield from packed(summed(held))

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table([pa.array([], pa.string()), pa.array([], pa.int64())], ["phrase", "n"])
        for batch in batches:
            total = summed([total, pa.table([pc.list_flatten(batch.column(name)) for name in ("phrases", "counts")], ["phrase", "n"])])
        total = total.filter(pc.greater_equal(total["n"], least))
        yield from total.add_column(0, "lang", pa.array([key[0].as_py()] * len(total), pa.string())).to_batches()

    counts = docs.mapInArrow(gather, "lang string, part int, phrases array<string>, counts array<bigint>")
    return counts.groupBy("lang", "part").applyInArrow(add_up, "lang string, phrase string, n long")


def phrases(docs: DataFrame, least: int = 100, longest: int = 5, absorbed: int = 100, chunk: int = 3 << 20) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the fixed phrases in ``docs`` (lang, text).

    A-Z count as a-z.  Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces
    into words at spaces and tabs.  A phrase has 2 to ``longest`` words of one piece and
    occurs ``a`` times in its language, ``least`` times or more.  Cut in two, its parts occur
    ``l`` and ``r`` times; with ``n`` words in the language, its score is the whole part
    of 1000 * a * n / (l * r) at the cut where that is smallest, the first such one.  A phrase
    is left out if a longer one around it occurs at least ``absorbed`` percent as often.
    Missing texts have no words, a missing language counts as ``und``; repeated rows count
    each; other columns are ignored.  ``chunk`` bounds the text that a task works on at once.
    """
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    known = [frequent_slots(texts, range(1, 3), None, least, chunk)] * 2
    if longest > 2:
        known += [frequent_slots(texts, range(3, longest + 1), known[1], least, chunk)] * (longest - 2)
    counts = stored(phrase_counts(texts, known, least, chunk), "phrase-counts")

    totals = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("total"))
    found = counts.where("instr(phrase, ' ') > 0").select("lang", "phrase", F.expr("size(split(phrase, ' ')) - 1").alias("width"), F.col("n").alias("a"))
    inside = F.explode(F.array(F.expr("substring_index(phrase, ' ', width)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
    around = found.select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = found.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True)))

    words = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", "a", "width", F.explode(F.sequence(F.lit(1), "width")).alias("cut"))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, 1, F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.col("width")), " "))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(totals.toDF("lang", part, count), ["lang", part])
    cuts = cuts.join(totals.where("part = ''").select("lang", F.col("total").alias("n")), "lang")
    exact = "cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0)) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))"
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most fixed phrases of every language."""
    found = phrases(read_table(spark, folder, "documents"))
    best = top_k_per_group(found, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], 2000)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
