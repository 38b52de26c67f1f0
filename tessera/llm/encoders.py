"""Cached encoding of texts chunk by chunk, for two kinds of public tokenizer files.

A text is cut at spaces into chunks that the tokenizer encodes independently of each
other, so the ids of a text are the ids of its chunks in order.  A chunk is encoded once
and then found in a dictionary, which lives as long as the Python worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np

SPACE = "▁"  # how sentencepiece vocabularies write a space


class ChunkCache(dict):
    """What is known about chunks, with a bound on how many are remembered.

    ``fixed`` entries always stay; when ``limit`` further ones have gathered, those are
    forgotten and gather anew.  ``compute`` gets a list of unknown chunks and returns
    one value for each.
    """

    def __init__(self, compute: Callable[[list[str]], list], fixed: dict | None = None, limit: int = 250_000):
        self.compute, self.fixed, self.limit = compute, fixed or {}, limit
        super().__init__(self.fixed)

    def learn(self, rows: list[list[str]]) -> None:
        """Make every chunk of ``rows`` known, at least until the next call."""
        if len(self) > self.limit + len(self.fixed):
            self.clear()
            self.update(self.fixed)
        unknown = list({chunk for row in rows for chunk in row if chunk not in self})
        if unknown:
            self.update(zip(unknown, self.compute(unknown), strict=True))


_KEPT: dict = {}


def kept(key: tuple, make: Callable):
    """One object per key and Python worker, made on first use and reused by later tasks."""
    if key not in _KEPT:
        _KEPT[key] = make()
    return _KEPT[key]


class PieceEncoder:
    """Chunks and ids of a sentencepiece model file.

    Cutting at spaces is exact where no piece holds a space behind another character and
    the model leaves texts as they are; other models are refused.
    """

    _uneven = re.compile(f"  |^ | $|{SPACE}")
    _marked = re.compile(f"{SPACE}+[^{SPACE}]*")

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        probe = "Ａ  ﬁ a"
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces) or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{path}: its pieces cross spaces or it rewrites texts")

    def chunks(self, text: str) -> list[str]:
        """Chunks without the space each of them starts with."""
        if not text:
            return []
        if self._uneven.search(text):
            return [c[1:] for c in self._marked.findall(SPACE + text.replace(" ", SPACE))]
        return text.split(" ")

    def encode(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk; the empty chunk is a lone space."""
        lone = [self.model.piece_to_id(SPACE)]
        return [i if c else lone for c, i in zip(chunks, self.model.encode(chunks, num_threads=1), strict=True)]


def byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteEncoder:
    """Chunks and ids of a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    Merges of such files are listed in the order of their ids, so the vocabulary itself
    gives the ranks for ``tiktoken``, which encodes several times faster and returns the
    same ids.  Special tokens written in a text become their ids, as is the default of
    ``tokenizers``.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    _uneven = re.compile(r" (?:\s|$)")
    _cut = re.compile(r" (?=\S)")

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
            raise ValueError(f"{path}: not a plain byte-level vocabulary")
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.codec = tiktoken.Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def chunks(self, text: str) -> list[str]:
        """Chunks without the space they start with; the first one is marked by a space
        if the text starts without one."""
        if not text:
            return []
        cut = self._cut.split(text) if self._uneven.search(text) else text.split(" ")
        if cut[0]:
            cut[0] = " " + cut[0]
        else:
            del cut[0]
        return cut

    def ids(self, text: str) -> np.ndarray:
        """Ids of a whole text.  Where many words are rare, this is faster than looking chunks up."""
        return self.codec.encode_to_numpy(text, allowed_special="all")

    def encode(self, chunks: list[str]) -> list[list[int]]:
        texts = [c[1:] if c[0] == " " else " " + c for c in chunks]
        plain, search = self.codec.encode_ordinary, self.special.search
        return [self.codec.encode(t, allowed_special="all") if search(t) else plain(t) for t in texts]
