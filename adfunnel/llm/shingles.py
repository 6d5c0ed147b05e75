"""Hashed word shingles, alike in every task and on every machine."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

MAX_WORDS = 250_000  # word hashes kept per Python worker, about 40 MB


class WordHashes(dict):
    """64-bit hash by word, filled on first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def hash_words(text: str) -> np.ndarray:
    """Hashes of the words of ``text``: runs without ASCII white space, A-Z lower-cased."""
    known = word_hashes()
    if len(known) > MAX_WORDS:
        known.clear()
    words = text.encode().lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in text order."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[k : k + n]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words is one shingle, one without words has none."""
    words = hash_words(text)
    return np.unique(combine(words, min(width, len(words)))) if len(words) else words
