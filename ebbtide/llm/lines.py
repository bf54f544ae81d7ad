"""Removes lines that several documents share, in a way that can be taken back.

Lines are compared by key: white space at both ends is removed and A-Z is
lower-cased. A key of at least ``LEAST_CHARS`` characters that several documents
hold keeps its lines only in the document with the smallest id.

The index behind it has two exact tables and a filter. The references say which
document holds which key, the counts say how many documents hold a repeated key
and which comes first. Cuckoo filters, one per shard of the keys, hold the
repeated keys: most lines of a corpus occur once, and the filter lets them pass
without a look at the counts. Documents can be added and deleted; each changes
only the counts of its own keys, and keys enter or leave the filters with them.
A deleted document gives the lines that others lost to it back to them.

Defined results: a null or empty text is one empty line; rows that repeat an id
count as one document; rows without an id count as one document that comes after
all others; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored
from ebbtide.session import ship_package

LEAST_CHARS = 10
BLANKS = " \t\n\x0b\x0c\r"
SHARDS = 1024
#: Filters up to this size go to every executor; beyond it all lines are looked up in the counts.
BROADCAST_BYTES = 32 << 20
KEY = ["high", "low"]
_LAST = 2**63 - 1


class CuckooFilter:
    """A set of 64-bit numbers that answers "maybe" or "no".

    A number's mark may sit in one of two buckets of four slots, and either
    bucket follows from the other and the mark, so marks can be moved and deleted.
    """

    SLOTS = 4
    MAX_MOVES = 500

    def __init__(self, marks: array):
        self.marks = marks
        self.mask = len(marks) // self.SLOTS - 1

    @classmethod
    def of(cls, numbers: Iterable[int], count: int) -> CuckooFilter:
        """A filter of ``numbers`` with room for as many again."""
        numbers, buckets = list(numbers), 1
        while buckets * cls.SLOTS < 2 * count:
            buckets *= 2
        while True:
            made = cls(array("H", bytes(2 * cls.SLOTS * buckets)))
            if all(map(made.insert, numbers)):
                return made
            buckets *= 2

    def _places(self, number: int) -> tuple[int, int]:
        return (number & 0xFFFF) or 1, (number >> 26) & self.mask

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 8) & self.mask

    def insert(self, number: int) -> bool:
        """Add a number; False if it finds no room (the filter is then to be
        built anew from the counts)."""
        mark, bucket = self._places(number)
        marks, slots = self.marks, self.SLOTS
        for move in range(self.MAX_MOVES):
            for slot in range(bucket * slots, bucket * slots + slots):
                if not marks[slot]:
                    marks[slot] = mark
                    return True
            if move:
                slot = bucket * slots + move % slots
                marks[slot], mark = mark, marks[slot]
            bucket = self._other(bucket, mark)
        return False

    def delete(self, number: int) -> None:
        """Take a number out that was inserted before."""
        mark, bucket = self._places(number)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self.marks[slot] == mark:
                    self.marks[slot] = 0
                    return


class ShardedFilters:
    """All shards' filters side by side, for lookups of many numbers at once."""

    def __init__(self, filters: dict[int, bytes]):
        self.starts, self.masks = np.zeros(SHARDS, np.int64), np.zeros(SHARDS, np.int64)
        parts, length = [np.zeros(CuckooFilter.SLOTS, np.uint16)], CuckooFilter.SLOTS
        for shard, marks in filters.items():
            parts.append(np.frombuffer(marks, np.uint16))
            self.starts[shard], self.masks[shard] = length, len(parts[-1]) // CuckooFilter.SLOTS - 1
            length += len(parts[-1])
        self.marks = np.concatenate(parts)

    def may_hold(self, shards: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        marks = numbers & 0xFFFF
        marks[marks == 0] = 1
        masks, starts = self.masks[shards], self.starts[shards]
        first = (numbers >> 26) & masks
        found = np.zeros(len(numbers), bool)
        for bucket in (first, first ^ (marks * 0x5BD1E995 >> 8) & masks):
            for slot in range(CuckooFilter.SLOTS):
                found |= self.marks[starts + bucket * CuckooFilter.SLOTS + slot] == marks
        return found


@dataclass
class LineIndex:
    """``references``: (high, low, doc_id), one per key and document; ``counts``:
    (high, low, documents, first) of repeated keys; ``filters``: (shard, marks)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame


def _line_key(line: str) -> bytes | None:
    """Digest of a line's key; none if the key is short."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= LEAST_CHARS else None


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The keys that each row holds, once per row, as two 64-bit halves."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, counts = [], []
            for text in batch.column(1):
                found = set(map(_line_key, (text.as_py() or "").split("\n"))) - {None}
                packed.append(b"".join(found))
                counts.append(len(found))
            halves = np.frombuffer(b"".join(packed), np.int64).reshape(-1, 2)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64())], [*KEY, "doc_id"])

    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST))
    return docs.select(ids.alias("doc_id"), text_col).mapInArrow(keys, "high long, low long, doc_id long")


def _counted(references: DataFrame) -> DataFrame:
    """Keys that at least two documents hold, with their number and the first."""
    return (references.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"), F.max("doc_id").alias("_last"))
            .filter("first < _last").drop("_last"))


def _shard():
    return F.pmod("high", F.lit(SHARDS)).cast("int").alias("shard")


def _filled(changes: DataFrame) -> DataFrame:
    """The filters after ``changes`` (shard, marks, low, change): a shard's
    former marks come first, then what leaves (-1) and enters (1). A filter
    that has no more room comes out as null."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(shard, former, entering, leaving):
            if former is None:
                made = CuckooFilter.of(entering, len(entering))
            else:
                made = CuckooFilter(array("H", former))
                for low in leaving:
                    made.delete(low)
                if not all(map(made.insert, entering)):
                    made = None
            return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([made and made.marks.tobytes()], pa.binary())], ["shard", "marks"])

        current, former, entering, leaving = None, None, array("q"), array("q")
        for batch in batches:
            for shard, marks, low, change in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != current:
                    if current is not None:
                        yield result(current, former, entering, leaving)
                    current, former, entering, leaving = shard, None, array("q"), array("q")
                if marks is not None:
                    former = marks
                else:
                    (entering if change > 0 else leaving).append(low)
        if current is not None:
            yield result(current, former, entering, leaving)

    return changes.repartition("shard").sortWithinPartitions("shard", "change").mapInArrow(fill, "shard int, marks binary")


def _entries(keys: DataFrame, change) -> DataFrame:
    return keys.select(_shard(), F.lit(None).cast("binary").alias("marks"), "low", change.cast("int").alias("change"))


def update_index(index: LineIndex | None, added: DataFrame | None = None, deleted: DataFrame | None = None) -> LineIndex:
    """The index after deleting the documents whose ids are in ``deleted`` and
    adding the documents ``added`` (doc_id, text; ids new to the index)."""
    ship_package((added if added is not None else deleted).sparkSession)
    new = None if added is None else stored(line_references(added), "line-references")
    if index is None:
        counts = stored(_counted(new), "line-counts")
        return LineIndex(new, counts, stored(_filled(_entries(counts, F.lit(1))), "line-filters"))

    references, touched = index.references, []
    if deleted is not None:
        ids = deleted.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id")).distinct()
        touched.append(references.join(ids, "doc_id", "left_semi"))
        references = stored(references.join(ids, "doc_id", "left_anti"), "line-references")
    if new is not None:
        touched.append(new)
        references = references.union(new)
    keys = touched[0].union(touched[-1]).select(*KEY).distinct()
    before, after = index.counts.join(keys, KEY, "left_semi"), stored(_counted(references.join(keys, KEY, "left_semi")), "line-counts")
    counts = stored(index.counts.join(keys, KEY, "left_anti").union(after), "line-counts")
    changed = (before.select(*KEY, F.lit(-1).alias("change")).union(after.select(*KEY, F.lit(1)))
               .groupBy(*KEY).agg(F.sum("change").alias("change")).filter("change <> 0"))
    former = index.filters.select("shard", "marks", F.lit(0).cast("long").alias("low"), F.lit(-2).alias("change"))
    filters = stored(former.union(_entries(changed, F.col("change"))).transform(_filled), "line-filters")
    full = filters.filter("marks is null")
    if not full.isEmpty():
        anew = _entries(counts, F.lit(1)).join(full.select("shard"), "shard", "left_semi")
        filters = stored(filters.filter("marks is not null").union(_filled(anew)), "line-filters")
    return LineIndex(references, counts, filters)


def _may_be_repeated(references: DataFrame, filters: DataFrame) -> DataFrame:
    """``references`` without those that the filters rule out."""
    if (filters.agg(F.sum(F.length("marks"))).first()[0] or 0) > BROADCAST_BYTES:
        return references
    shared = references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["marks"]) for r in filters.collect()})

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = ShardedFilters(shared.value)
        for batch in batches:
            high, low = (batch.column(i).to_numpy() for i in (0, 1))
            yield batch.filter(pa.array(lookup.may_hold(high % SHARDS, low)))

    return references.select(*KEY, "doc_id").mapInArrow(passed, "high long, low long, doc_id long")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` (which the index must hold): doc_id, n_lines,
    n_dropped and kept, the text without lines that an earlier document has."""
    ship_package(docs.sparkSession)
    late = _may_be_repeated(index.references, index.filters).join(index.counts, KEY).filter("doc_id > first")
    # 64 bits tell the lines of one document apart.
    drops = late.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("high").alias("repeated"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lines, dropped = [], [], []
            for text, repeated in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                lines.append(text.count("\n") + 1)
                gone = 0
                if repeated.is_valid:
                    keys = {k.to_bytes(8, "little", signed=True) for k in repeated.as_py()}
                    stay = [line for line in text.split("\n") if (_line_key(line) or b"")[:8] not in keys]
                    gone, text = lines[-1] - len(stay), "\n".join(stay)
                kept.append(text)
                dropped.append(gone)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                                             ["doc_id", "n_lines", "n_dropped", "kept"])

    joined = texts.join(drops, F.coalesce("doc_id", F.lit(_LAST)) == F.col("_id"), "left")
    return joined.select("doc_id", "text", "repeated").mapInArrow(rewrite, "doc_id long, n_lines long, n_dropped long, kept string")
