"""A toxicity classifier that learns to ignore which group a sentence names.

Labelled texts that name a group are copied with the name swapped for another of the same
kind.  Training penalises any change of score between the two, so the names themselves
carry no weight and neutral mentions are not flagged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_lists
from tessera.session import stored
from tessera.sources.tables import read_table

#: Names of groups, one kind per line; a name is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "old", "young"),
)
_word = re.compile(r"\w+")


def words_of(text: str) -> set[str]:
    """Distinct lower-case words."""
    return set(_word.findall(text.lower()))


class Examples:
    """Texts as lists of feature numbers, laid end to end."""

    def __init__(self, rows: pa.ListArray):
        self.count = len(rows)
        self.flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.row = np.repeat(np.arange(self.count), rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.flat], self.count)

    def gradient(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.flat, errors[self.row], size)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: Examples, labels: np.ndarray, given: Examples, swapped: Examples, scale: np.ndarray,
        penalty: float = 5.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights of the features and bias of a logistic model of ``labels`` (0 or 1).

    ``given`` and ``swapped`` are the same texts before and after a swap of identity terms;
    ``penalty`` weighs the squared change of score between them.  ``scale`` says how
    strongly each feature may act.
    """
    prior = (labels.sum() + 1) / (len(labels) + 2)
    weights, bias = np.zeros(len(scale)), math.log(prior / (1 - prior))
    mean, spread = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        own = scale * weights
        errors = (sigmoid(rows.sums(own) + bias) - labels) / max(1, rows.count)
        slope = rows.gradient(errors, len(scale))
        if given.count:
            p, q = (sigmoid(e.sums(own) + bias) for e in (given, swapped))
            change = 2 * penalty * (p - q) / given.count
            slope += given.gradient(change * p * (1 - p), len(scale)) - swapped.gradient(change * q * (1 - q), len(scale))
        slope = np.append(scale * slope + 1e-3 * weights, errors.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return scale * weights, float(bias)


def toxicity_scorer(labelled: DataFrame, sample: int = 20_000, features: int = 30_000, terms=IDENTITY_TERMS) -> Callable[[str], Column]:
    """Learns from ``labelled`` (text, toxic) and returns a function that scores a text column.

    The model learns from about ``sample`` rows at most, picked by a hash of all columns but
    the label, so that an id tells copies of a text apart; rows without a text or a label of 0 or 1 are left out.  It weighs at most ``features``
    words, those of at least five texts that the two labels share most unevenly.  Scores
    lie between 0 and 1, higher for texts that are likelier toxic.  A missing or empty text
    gets the score of a text without known words.
    """
    order = F.xxhash64(*(c for c in labelled.columns if c != "toxic"))
    usable = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), order.alias("order"))
    share = min(1.0, sample / max(1, usable.count()))
    hashed = F.pmod("order", F.lit(1_000_000)) < round(1_000_000 * share)

    @F.arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(words_of(t)) for part in text_lists(texts) for t in part], pa.list_(pa.string()))

    examples = stored(usable.where(hashed & F.col("text").isNotNull()).select(distinct_words("text").alias("words"), "toxic"), "toxicity-examples")
    total, positive = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    a, b = F.col("n") - F.col("p"), F.col("p")
    prior = positive / max(1, total)
    uneven = F.abs(F.log((b + 10 * prior + 1e-9) / (positive + 1)) - F.log((a + 10 * (1 - prior) + 1e-9) / (total - positive + 1)))
    words = (examples.select(F.explode("words").alias("word"), "toxic").groupBy("word")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("p")).where("n >= 5").select("word", uneven.alias("scale")))
    chosen = words.orderBy(F.desc("scale"), "word").limit(features).toArrow()
    vocabulary = chosen.column("word").to_pylist()
    spark = labelled.sparkSession
    numbers = spark.sparkContext.broadcast({w: i for i, w in enumerate(vocabulary)})
    swaps = {term: group[(i + 1) % len(group)] for group in terms for i, term in enumerate(group)}

    @F.arrow_udf("own array<int>, swapped array<int>")
    def numbered(rows: pa.Array) -> pa.Array:
        known, own, other = numbers.value, [], []
        for words in rows.to_pylist():
            own.append([known[w] for w in words if w in known])
            new = {swaps.get(w, w) for w in words}
            other.append(None if new == set(words) else sorted(known[w] for w in new if w in known))
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(own, kind), pa.array(other, kind)], ["own", "swapped"])

    rows = examples.select(numbered("words").alias("x"), "toxic").select("x.own", "x.swapped", "toxic").toArrow().combine_chunks()
    own, other = (rows.column(c).combine_chunks() for c in ("own", "swapped"))
    changed = other.is_valid()
    weights, bias = fit(Examples(own), rows.column("toxic").to_numpy(), Examples(own.filter(changed)), Examples(other.filter(changed)),
                        chosen.column("scale").to_numpy())
    model = spark.sparkContext.broadcast(dict(zip(vocabulary, weights.tolist(), strict=True)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = model.value
        sums = [sum(map(known.__getitem__, sorted(known.keys() & words_of(t)))) for part in text_lists(texts) for t in part]
        return pa.array(sigmoid(np.array(sums, float) + bias))

    return score


THRESHOLD = 0.3  # a text counts as toxic from this score on

#: Documents that never serve as examples.
HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of the documents with a toxicity label, without the quarter held out for evaluation."""
    known = labels.where(f"not ({HELD_OUT})").select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    score = toxicity_scorer(labelled_texts(docs, labels))
    scored = docs.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
