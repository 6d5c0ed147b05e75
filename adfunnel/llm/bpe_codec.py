"""Byte-pair encoding and decoding that reuses chunks shared by documents.

A rolling hash over the characters cuts each text where its content says so,
so a passage copied into another document falls into the same chunks there.
Each worker reuses the chunks it has encoded, but starts anew after about
``MAX_CHUNKS`` of them. A cut may split a word;
the join is then repaired by encoding anew from the last white space before
the cut to the first after it. At white space the tokenizer starts afresh, so
from there on both chunks agree with an encoding of the whole text.

Only tokenizers that drop white space and encode words one by one qualify,
which is checked when the file is loaded. An absent text has no tokens.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.batches import map_batches, texts_of

WINDOW, MEAN_CHUNK = 8, 512
# Entries kept per Python worker: about 50 MB of words and 10 MB of chunks.
MAX_WORDS, MAX_CHUNKS = 250_000, 5_000


def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = lambda s: tokenizer.encode(s, add_special_tokens=False).ids
    if ids(" a \n b ") != ids("a") + ids("b") or tokenizer.decoder is not None:
        raise ValueError(f"{path}: not a tokenizer that drops white space and encodes word by word")
    return tokenizer


def cut_points(text: str) -> np.ndarray:
    """Where to cut: after characters whose last ``WINDOW`` predecessors hash to zero."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    if len(codes) < 2 * WINDOW:
        return np.empty(0, dtype=np.int64)
    rolled = np.zeros(len(codes) - WINDOW + 1, dtype=np.uint32)
    for k in range(WINDOW):
        rolled = rolled * np.uint32(0x01000193) + codes[k : len(codes) - WINDOW + 1 + k]
    rolled *= np.uint32(0x9E3779B1)
    cuts = np.flatnonzero(rolled < np.uint32(2**32 // MEAN_CHUNK)) + WINDOW
    return cuts[cuts < len(codes)]


class ChunkEncoder:
    """Encodes texts to ids, as bytes of little-endian 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.words: dict[str, bytes] = {"": b""}
        self.chunks: dict[str, tuple[str, bytes | None, str]] = {}

    def tokens(self) -> np.ndarray:
        """The token of each id."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        out = np.empty(max(vocabulary.values()) + 1, object)
        out[list(vocabulary.values())] = list(vocabulary)
        return out

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.words]
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.words[word] = np.array(found.ids, dtype="<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > MAX_WORDS:
            self.words = {"": b""}
        if len(self.chunks) > MAX_CHUNKS:
            self.chunks = {}
        cut = []
        for text in texts:
            # Line feeds and tabs end words just as blanks do.
            text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
            ends = [0, *cut_points(text).tolist(), len(text)]
            cut.append([text[a:b] for a, b in zip(ends, ends[1:], strict=False)])
        parts: dict[str, list[str]] = {c: c.split(" ") for c in {c for cs in cut for c in cs} if c not in self.chunks}
        self.learn({w for p in parts.values() for w in p[1:-1]})
        for chunk, p in parts.items():
            whole = b"".join(map(self.words.__getitem__, p[1:-1])) if len(p) > 1 else None
            self.chunks[chunk] = (p[0], whole, p[-1])
        joined = [self.repair(cs) for cs in cut]
        self.learn({x for doc in joined for x in doc if isinstance(x, str)})
        return [b"".join(self.words[x] if isinstance(x, str) else x for x in doc) for doc in joined]

    def repair(self, chunks: list[str]) -> list[str | bytes]:
        """The document as encoded runs of whole words and, between them, words that span a join."""
        out: list[str | bytes] = []
        open_word: list[str] = []
        for head, whole, tail in map(self.chunks.__getitem__, chunks):
            open_word.append(head)
            if whole is not None:
                out += ["".join(open_word), whole]
                open_word = [tail]
        return [*out, "".join(open_word)]


@lru_cache(maxsize=1)
def encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return ChunkEncoder(path)


def ids_column(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), dtype="<i4"))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text, without added special tokens."""

    def start():
        own = encoder(tokenizer_file)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([batch.column(0), ids_column(own.encode(texts_of(batch.column(1))))], ["doc_id", "ids"])

        return step

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, ids array<int>")


def spell(ids: pa.Array, tokens: np.ndarray) -> pa.Array:
    return pa.array([" ".join(tokens[x.values.to_numpy()]) if x.is_valid else "" for x in ids], pa.string())


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for, special tokens included."""

    def start():
        tokens = encoder(tokenizer_file).tokens()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*batch.columns, spell(batch.column(1), tokens)], ["doc_id", "ids", "text"])

        return step

    return map_batches(encoded.select("doc_id", "ids"), start, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """What ``decode`` gives for the result of ``encode``, in one pass and one Python worker for each core."""

    def start():
        own = encoder(tokenizer_file)
        tokens = own.tokens()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = ids_column(own.encode(texts_of(batch.column(1))))
            return pa.RecordBatch.from_arrays([batch.column(0), ids, spell(ids, tokens)], ["doc_id", "ids", "text"])

        return step

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, ids array<int>, text string")
