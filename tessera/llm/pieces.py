"""Encoding and decoding with merge-type sentencepiece vocabularies.

Adjacent symbols are merged in the order of the score of what they form: an agenda holds
every pair that is a piece, the best one leaves first, and its neighbours enter anew.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import text_slices, texts_of
from tessera.llm.encoders import SPACE, ChunkCache, PieceEncoder, kept
from tessera.sources.tables import read_table


class PieceCodec:
    """Encodes and decodes by the vocabulary of a sentencepiece model file.

    Characters outside the vocabulary become one piece per UTF-8 byte; a model without
    such byte pieces is refused.
    """

    def __init__(self, path: str):
        self.cutter = PieceEncoder(path)
        model, pieces = self.cutter.model, self.cutter.pieces
        ids = range(len(pieces))
        self.bytes = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{path}: no pieces for single bytes")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ranks = {pieces[i]: (-model.get_score(i), i) for i in plain}
        self.surfaces = [b""] * len(pieces)
        for i in plain:
            self.surfaces[i] = pieces[i].replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.surfaces[i] = bytes([byte])

    def merge(self, text: str) -> list[int]:
        """Ids of one chunk, spaces written as in the vocabulary."""
        rank, end = self.ranks.get, len(text)
        symbols: list[str | None] = list(text)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []
        for i in range(end - 1):
            pair = symbols[i] + symbols[i + 1]
            if found := rank(pair):
                agenda.append((found[0], i, pair))
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            left, j = symbols[i], after[i]
            # The entry is out of date if either symbol has since been merged.
            if left is None or j >= end or left + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := rank(wider := pair + symbols[k]):
                    heappush(agenda, (found[0], i, wider))
            if (h := before[i]) >= 0 and (found := rank(wider := symbols[h] + pair)):
                heappush(agenda, (found[0], h, wider))
        ids = []
        for symbol in symbols:
            if symbol is not None:
                found = rank(symbol)
                ids += [found[1]] if found else [self.bytes[b] for b in symbol.encode()]
        return ids

    def encode(self, chunks: list[str]) -> list[bytes]:
        """32-bit ids of each chunk, after checking them against the library's."""
        own = [self.merge(SPACE + chunk.replace(" ", SPACE)) for chunk in chunks]
        for chunk, ids, expected in zip(chunks, own, self.cutter.encode(chunks), strict=True):
            if ids != expected:
                raise ValueError(f"sentencepiece encodes {chunk!r} as {expected}, not {ids}")
        return [np.array(ids, "<i4").tobytes() for ids in own]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space that encoding puts first."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def encode_and_decode(docs: DataFrame, model: str, remembered: int = 1_000_000) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` are those of the sentencepiece library for the whole text without begin or
    end ids, ``decoded`` is the text they stand for.  A missing or empty text gives no
    ids and an empty text; repeated rows are encoded each; other columns are ignored.
    ``model`` is a file that every worker can open.  A worker remembers the ids of about
    ``remembered`` chunks (200 MB), as merging symbols takes most of the time.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept((model, "codec"), lambda: PieceCodec(model))
        known = kept((model, "ids"), lambda: ChunkCache(codec.encode, limit=remembered))
        for batch in batches:
            for part in text_slices(batch):
                rows = [codec.cutter.chunks(text) for text in texts_of(part)]
                known.learn(rows)
                encoded = [np.frombuffer(b"".join(map(known.__getitem__, row)), "<i4") for row in rows]
                ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(encoded))),
                     pa.array([codec.decode(ids.tolist()) for ids in encoded], pa.string())],
                    ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def document_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's sentencepiece ids, and a digest of the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_and_decode(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
