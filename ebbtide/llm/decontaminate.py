"""Documents that contain benchmark texts, whole or slightly edited.

An item of m characters that occurs with at most k edits shares at least
m + 1 - q - k * q of its q-grams with the place where it occurs, all on
neighbouring diagonals (text position minus item position). So the shared
q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are verified by an alignment restricted to the band. Short items, for
which long q-grams leave no room for the edits allowed, are found by shorter
ones. Items of less than ``Q`` characters are compared exactly and count only
between word borders, so that "art" is not found in "start".

Texts are compared in lower case with white space folded. The benchmark is read
in blocks of at most ``block_chars`` characters, and each block is one pass
over the documents, so a task never holds more of it than that.

Defined results: null and empty texts contain nothing, and null and empty items
are in no text; repeated documents and repeated items are reported each; empty tables give an empty
result; other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.shingles import MULTIPLIER, mix
from ebbtide.session import ship_package

Q = 8
SHORT_Q = 4
#: Short items that are counted at once; they share many q-grams with any text.
SHORT_ITEMS = 2000


def characters(text: str | None) -> np.ndarray:
    """Code points of the lower-case text with single blanks."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "surrogatepass"), np.uint32)


@cache
def _word_characters() -> np.ndarray:
    """Whether a code point is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def qgrams(chars: np.ndarray, q: int = Q) -> np.ndarray:
    count = max(len(chars) - q + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(q):
        total = total * MULTIPLIER + chars[k:k + count]
    return mix(total)


def banded_alignment(item: np.ndarray, text: np.ndarray, start: np.ndarray, limit: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text`` and where the
    stretch ends. ``start`` holds the cost of beginning at each of the band's
    positions; ``text`` is as long as item and band together. Costs never fall
    from one character to the next, so the search ends once all exceed ``limit``."""
    width = len(start)
    steps = np.arange(width)
    cost = start
    for i, char in enumerate(item):
        change = cost + (text[i:i + width] != char)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
        if i % 8 == 7 and cost.min() > limit:
            break
    best = int(cost.argmin())
    return int(cost[best]), len(item) + best


class BenchmarkBlock:
    """The q-grams of a block of items, ready to be counted in documents."""

    def __init__(self, items: list[tuple[int, np.ndarray]], edit_share: float, q: int = Q):
        self.q = q
        self.ids = [i for i, _ in items]
        self.chars = [chars for _, chars in items]
        lengths = np.array([len(c) for c in self.chars], np.int64)
        self.edits = np.minimum((edit_share * lengths).astype(np.int64), (lengths - q) // q)
        self.bound = lengths + 1 - q - self.edits * q
        self.step = 2 * self.edits + 1
        grams = [qgrams(c, q) for c in self.chars]
        values = np.concatenate(grams)
        order = values.argsort(kind="stable")
        self.values = values[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        # A bit table answers for most q-grams of a text that no item has them.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(values >> np.uint64(42)).astype(np.int64)] = True

    def regions(self, chars: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of the bands with enough shared q-grams."""
        grams = qgrams(chars, self.q)
        at = np.flatnonzero(self.seen[(grams >> np.uint64(42)).astype(np.int64)])
        first = self.values.searchsorted(grams[at], "left")
        count = self.values.searchsorted(grams[at], "right") - first
        total = int(count.sum())
        if not total:
            return []
        hit = np.repeat(first - np.concatenate(([0], count.cumsum()[:-1])), count) + np.arange(total)
        item = self.item[hit]
        diagonal = np.repeat(at, count) - self.place[hit]
        band = diagonal // self.step[item]
        # Each band spans two steps, so that it overlaps the next one.
        keys, shared = np.unique(np.concatenate((item << 40 | band + (1 << 30), item << 40 | band - 1 + (1 << 30))), return_counts=True)
        items = keys >> 40
        enough = shared >= self.bound[items]
        return [(int(i), int(b) * int(self.step[i])) for i, b in zip(items[enough], (keys[enough] & ((1 << 40) - 1)) - (1 << 30))]

    def matches(self, chars: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, begin, end, edits) of each place that holds an item."""
        found: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for i, diagonal in self.regions(chars):
            item, limit, width = self.chars[i], int(self.edits[i]), 2 * int(self.step[i]) + 1
            begin = max(diagonal, -len(item))
            region = np.full(len(item) + width, 2**32 - 1, np.uint32)
            part = chars[max(begin, 0):max(begin + len(region), 0)]
            region[max(-begin, 0):max(-begin, 0) + len(part)] = part
            edits, end = banded_alignment(item, region, np.zeros(width, np.int64), limit)
            if edits > limit:
                continue
            # The same alignment backwards from the end gives the beginning.
            back = np.full(len(item) + 2 * limit + 1, 2**32 - 1, np.uint32)
            before = region[:end][::-1][:len(back) - limit]
            back[limit:limit + len(before)] = before
            _, length = banded_alignment(item[::-1], back, np.abs(np.arange(2 * limit + 1) - limit), 2 * limit)
            start = max(begin + end - (length - limit), 0)
            found.setdefault((i, begin + end), (self.ids[i], start, min(begin + end, len(chars)), edits))
        yield from found.values()


class TinyItems:
    """Items of less than ``Q`` characters, by length."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.by_length: dict[int, dict[bytes, list[int]]] = {}
        for item_id, chars in items:
            self.by_length.setdefault(len(chars), {}).setdefault(chars.tobytes(), []).append(item_id)
        self.values = {length: np.unique(np.concatenate([qgrams(np.frombuffer(key, np.uint32), length) for key in keys]))
                       for length, keys in self.by_length.items()}

    def matches(self, chars: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item id, begin, end, 0) of each place that holds an item."""
        inside = np.concatenate(([False], _word_characters()[chars], [False]))
        border = ~(inside[:-1] & inside[1:])
        for length, keys in self.by_length.items():
            starts = np.flatnonzero(border[:-length] & border[length:])
            starts = starts[np.isin(qgrams(chars, length)[starts], self.values[length])]
            for begin in starts.tolist():
                for item_id in keys.get(chars[begin:begin + length].tobytes(), ()):
                    yield item_id, begin, begin + length, 0


def searches(items: list[tuple[int, str]], edit_share: float) -> list[BenchmarkBlock | TinyItems]:
    """Each item in the search that finds it with all edits allowed."""
    tiny, short, long = [], [], []
    for item_id, text in items:
        chars = characters(text)
        n = len(chars)
        (tiny if n < Q else short if int(edit_share * n) > (n - Q) // Q else long).append((item_id, chars))
    return ([BenchmarkBlock(long, edit_share)] if long else []) + [
        BenchmarkBlock(short[i:i + SHORT_ITEMS], edit_share, SHORT_Q) for i in range(0, len(short), SHORT_ITEMS)] + ([TinyItems(tiny)] if tiny else [])


def _blocks(benchmark: DataFrame, min_chars: int, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator():
        length = len(characters(row[1]))
        if length < max(min_chars, 1):
            continue
        if block and size + length > block_chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += length
    if block:
        yield block


MATCHES = "doc_id long, item_id long, begin long, end long, edits long"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1, min_chars: int = 1,
                      block_chars: int = 2_000_000) -> DataFrame:
    """One row per place in a document that holds a benchmark item with at most
    ``edit_share`` edits per character: doc_id, item_id, begin and end (in the
    folded text) and edits. Items shorter than ``min_chars`` are passed over."""
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], MATCHES)
    for items in _blocks(benchmark, min_chars, block_chars):
        shared = spark.sparkContext.broadcast(searches(items, edit_share))

        def search(batches, shared=shared):
            for batch in batches:
                rows = [(doc_id.as_py(), *match) for doc_id, text in zip(batch.column(0), batch.column(1))
                        for chars in (characters(text.as_py()),) for block in shared.value for match in block.matches(chars)]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "begin", "end", "edits"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCHES))
    return found
