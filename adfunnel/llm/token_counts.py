"""Counting the tokens of texts without producing token ids.

A word starts as single characters. A heap repeatedly gives the adjacent pair
of symbols with the lowest merge rank, a linked list joins the two, and every
join makes one token less: the count is the initial symbols minus the merges.
Characters outside the vocabulary stand for as many tokens as UTF-8 bytes.

The counts equal those of the sentencepiece library for BPE models with byte
fallback. An absent or empty text has no tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.batches import LONG, map_batches, texts_of

SPACE = "▁"  # stands for a blank inside pieces
MAX_WORDS = 700_000  # counts kept per Python worker, about 90 MB


class WordCounts(dict):
    """Token count by word, filled on first use."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        self[word] = n = self.count(word)
        return n

    def count(self, word: str) -> int:
        ranks, size = self.ranks, len(word)
        # A symbol is the slice from its start to end[start]; before[start] is the previous symbol's start.
        end = list(range(1, size + 1))
        before = list(range(-1, size))
        heap = [(r, i, i + 1, i + 2) for i in range(size - 1) if (r := ranks.get(word[i : i + 2])) is not None]
        heapify(heap)
        merges = 0
        while heap:
            _, left, middle, stop = heappop(heap)
            if end[left] != middle or end[middle] != stop:
                continue  # one of the two has been merged since
            end[left], end[middle] = stop, 0
            before[stop] = left
            merges += 1
            if left and (r := ranks.get(word[before[left] : stop])) is not None:
                heappush(heap, (r, before[left], left, stop))
            if stop < size and (r := ranks.get(word[left : end[stop]])) is not None:
                heappush(heap, (r, left, stop, end[stop]))
        alone = (word[i] for i in range(size) if end[i] == i + 1)
        return size - merges + sum(len(c.encode()) - 1 for c in alone if c not in ranks)


class TokenCounter:
    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        usable = [i for i in range(self.model.get_piece_size()) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        usable.sort(key=lambda i: (-self.model.get_score(i), i))
        self.ranks = {self.model.id_to_piece(i): r for r, i in enumerate(usable)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ranks):
            raise ValueError(f"{model_file}: pieces that run over a blank are not supported")
        # No piece holds a line feed, so words end there too.
        self.feed = "\n" if not any("\n" in p for p in self.ranks) else ""
        self.words = re.compile(f"{SPACE}+[^{SPACE}{self.feed}]*|[^{SPACE}{self.feed}]+")
        self.counts = WordCounts(self.ranks)

    def count(self, text: str) -> int:
        if len(self.counts) > MAX_WORDS:
            self.counts.clear()
        plain = self.model.normalize(text)
        feeds = plain.count(self.feed) if self.feed else 0
        return feeds + sum(map(self.counts.__getitem__, self.words.findall(plain)))


@lru_cache(maxsize=1)
def token_counter(model_file: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs."""
    return TokenCounter(model_file)


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text."""

    def start():
        counter = token_counter(model_file)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = texts_of(batch.column(1))
            n_bytes = pa.array([len(t.encode()) for t in texts], LONG)
            n_tokens = pa.array([counter.count(t) for t in texts], LONG)
            return pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

        return step

    return map_batches(docs.select("doc_id", "text"), start, "doc_id long, n_bytes long, n_tokens long")
