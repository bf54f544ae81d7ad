"""Hashed word shingles of texts, as sorted sets of 64-bit numbers."""

from __future__ import annotations

import numpy as np
import xxhash

class WordHashes(dict):
    """Remembers the hash of every word seen, up to a bounded number."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of ``words`` words each. Words are runs of
    anything but ASCII white space, with A-Z lower-cased; a shorter text is one
    shingle, and a text without words has none."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    count = len(tokens) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mix(total * MULTIPLIER + hashes[k:k + count])
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
