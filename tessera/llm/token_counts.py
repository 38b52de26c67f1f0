"""Token counts of whole texts without shuffling words.

Most words of a corpus are few and frequent.  Their token counts are worked out once and
sent to every worker as a small table; other words are encoded where they occur and
remembered by that worker.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, texts_of
from tessera.llm.encoders import ByteEncoder, ChunkCache, PieceEncoder, kept
from tessera.sources.tables import read_table


def encoder_for(path: str):
    """The encoder of a tokenizer file: sentencepiece for ``.model``, else byte-level JSON."""
    return kept((path,), lambda: PieceEncoder(path) if path.endswith(".model") else ByteEncoder(path))


def most_common(counts: Counter, keep: int) -> Counter:
    return counts if len(counts) <= keep else Counter(dict(counts.most_common(keep)))


def frequent_chunks(docs: DataFrame, path: str, keep: int) -> list[str]:
    """About the ``keep`` most frequent chunks of all texts.

    Each task counts its own texts and passes on a summary of at most ``keep`` chunks;
    summaries are merged in a tree, so neither a task nor the driver holds more than a
    few of them.  Chunks on the border may be missed, which costs time and nothing else.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = encoder_for(path), Counter()
        for batch in batches:
            for part in text_slices(batch):
                for text in texts_of(part):
                    counts.update(encoder.chunks(text))
                if len(counts) > 8 * keep:
                    counts = most_common(counts, 2 * keep)
        yield pa.RecordBatch.from_pydict({"summary": pa.array([pickle.dumps(dict(most_common(counts, keep)))], pa.binary())})

    def merge(a: Counter, b: Counter) -> Counter:
        a.update(b)
        return most_common(a, 2 * keep)

    summaries = docs.select("text").mapInArrow(summarise, "summary binary")
    merged = summaries.rdd.map(lambda row: Counter(pickle.loads(row[0]))).treeAggregate(Counter(), merge, merge)
    return list(most_common(merged, keep))


def token_counts(docs: DataFrame, tokenizer: str, frequent: int = 30_000, remembered: int = 250_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    ``tokenizer`` is a file that every worker can open.  A missing or empty text has 0
    bytes and 0 tokens; repeated rows are counted each; other columns are ignored.
    ``frequent`` bounds the table sent to the workers, ``remembered`` the words that one
    worker keeps besides.
    """
    spark = docs.sparkSession
    common = frequent_chunks(docs, tokenizer, frequent)
    lengths = [len(ids) for ids in encoder_for(tokenizer).encode(common)]
    table = spark.sparkContext.broadcast(dict(zip(common, lengths, strict=True)))
    run = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        known = kept((run,), lambda: ChunkCache(lambda c: [len(i) for i in encoder.encode(c)], table.value, remembered))
        for batch in batches:
            totals = []
            for part in text_slices(batch):
                rows = [encoder.chunks(text) for text in texts_of(part)]
                known.learn(rows)
                totals += [sum(map(known.__getitem__, row)) for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and sentencepiece tokens of every document, and whether it exceeds 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read_table(spark, folder, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
