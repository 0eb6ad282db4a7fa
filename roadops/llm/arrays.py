"""Numpy helpers for texts as arrays of 64-bit hashes, used inside tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

KNOWN_WORDS = 150_000  # hashes that a task remembers, some 25 MB


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly; different values stay different."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_hash(text: str) -> int:
    """The same 64-bit hash of a text in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def rolling_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; empty if there are fewer."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:i + n]
    return mixed(out)


class WordHashes:
    """Hashes of words by ``of``, remembered as long as they are few."""

    def __init__(self, of: Callable[[str], int] = text_hash):
        self.of, self.known = of, {}

    def __call__(self, words: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.of(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
