"""Hashes of byte windows, and the content-picked positions that stand for them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ebbtide.llm.shingles import mix

#: Window starts handled at once; bounds the memory that a very long text takes.
BLOCK = 1 << 18
_BITS = np.uint64(20)
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class WindowHashes:
    """Polynomial hashes (modulo 2**64, over random byte values) of any
    stretch of one block of bytes, from one running sum."""

    _up = _down = np.empty(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._up) < len(data):
            cls = type(self)
            cls._up = _powers(_BASE, 2 * len(data))
            cls._down = _powers(pow(_BASE, -1, 2**64), 2 * len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self._up[:len(data)], out=self.sums[1:])

    def of(self, start, stop) -> np.ndarray:
        """Hashes of the bytes from each start up to before its stop."""
        return mix((self.sums[stop] - self.sums[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of every stretch of ``length`` bytes."""
        count = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:count]) * self._down[:count])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by running minima inside blocks."""
    count = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def window_groups(data: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the starts of all windows of ``length`` bytes by the smallest
    hashed ``gram`` inside the window (the leftmost of equal ones).

    Equal windows pick the same gram at the same place. Yields arrays of first
    start, last start, the gram's hash, the hash of all bytes that the group's
    windows cover, and the gram's distance from the first start.
    """
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin:begin + BLOCK + length - 1]
        hashes = WindowHashes(part)
        grams = hashes.every(gram)
        marked = (grams >> _BITS << _BITS) | np.arange(len(grams), dtype=np.uint64)
        picked = (_sliding_minimum(marked, length - gram + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
        last = np.concatenate((first[1:], [len(picked)])) - 1
        place = picked[first] - first
        yield (begin + first, begin + last, grams[picked[first]],
               hashes.of(first, last + length) ^ mix(place.astype(np.uint64) + np.uint64(1)), place)
