"""Cleans a corpus of documents and packs it into training sequences.

``STAGES`` lists the steps in order.  Each gets the documents that its predecessor left
and returns them in the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.packing import pack
from tessera.llm.secrets import redacted, secret_finder
from tessera.llm.substrings import remove_repeats
from tessera.llm.toxicity import THRESHOLD, labelled_texts, toxicity_scorer
from tessera.session import stored
from tessera.sources.tables import read_table


def with_text(docs: DataFrame, row: str, changed: Column, text: Column) -> list[Column]:
    """The columns of ``docs`` out of the struct ``row``, with the text and its length
    replaced where ``changed``."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    old = {c: F.col(row)[c] for c in docs.columns}
    return [(F.when(changed, new[c]).otherwise(v) if c in new else v).alias(c) for c, v in old.items()]


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``doc_id`` of its own for every row and the given one as ``_given_id``.

    Ids that are all filled and different stay.  Otherwise one row is left per id and text,
    where a missing id counts as one, and rows are numbered in the order of their ids, those
    without an id last.
    """
    docs = docs.withColumn("_given_id", F.col("doc_id"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    ordered = docs.dropDuplicates(["doc_id", "text"]).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def with_given_ids(docs: DataFrame) -> DataFrame:
    """Takes back what ``with_own_ids`` did to the ids."""
    return docs.withColumn("doc_id", F.col("_given_id")).drop("_given_id")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the classifier calls toxic."""
    score = toxicity_scorer(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score("text") < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates.

    Rows without an id, or repeated under one, are documents like any other; of those with
    the same id and text, one is kept.
    """
    rows = with_own_ids(docs)
    dropped = near_duplicates(rows).where("not kept").select("doc_id")
    # Once stored, its true size decides how it is joined.
    return with_given_ids(rows.join(stored(dropped, "dropped-documents"), "doc_id", "left_anti")).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of 50 words or more that a document with a smaller id holds, or an
    earlier one of several rows under one id or without any.

    Documents without such a passage stay as they are; others keep their remaining words,
    joined by single spaces.
    """
    rows = with_own_ids(docs)
    # Workers still hold memory from earlier stages, so a task gathers fewer windows at once.
    cut = remove_repeats(rows, chunk_windows=1_000_000).select(with_text(rows, "document", F.col("n_removed") > 0, F.col("kept")))
    return with_given_ids(cut).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    find = secret_finder(docs)
    found = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), find("text").alias("spans"))
    return found.select(with_text(docs, "document", F.size("spans") > 0, redacted(F.col("document.text"), F.col("spans"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
