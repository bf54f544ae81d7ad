"""Exact deduplication through a cuckoo index of text digests.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one space; null counts as empty. The index keeps one record per
live digest. Digests are dealt to many small shards; a shard's table holds
short fingerprints beside its records, so a lookup reads two buckets, and a
fingerprint hit is verified against the whole digest kept in that bucket.

Defined results: a row without an id never stays in place of a row with one;
rows that repeat an id share its fate; an empty table gives an empty result;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored
from ebbtide.session import ship_package

SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Shards of the index. A task holds one shard at a time, so memory is bounded
#: by 1/65536 of all distinct texts.
SHARDS = 65536

ENTRY_SCHEMA = "digest binary, doc_id long, copies long"
INDEX_SCHEMA = "digest binary, keep_id long, group_size long"


class CuckooIndex:
    """Cuckoo filter whose slots also point at the stored records.

    A digest may sit in one of two buckets of four slots. An insertion into two
    full buckets moves records to their other bucket; when that fails, the
    table doubles and is refilled from the stored digests.
    """

    SLOTS = 4
    MAX_MOVES = 64

    def __init__(self, buckets: int = 4):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.prints = array("H", bytes(2 * self.SLOTS * buckets))
        self.records: list = [None] * (self.SLOTS * buckets)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.prints[slot] == mark and self.records[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The live record of ``digest``: [digest, smallest id, copies]."""
        slot = self._slot(digest)
        return self.records[slot] if slot >= 0 else None

    def remove(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.prints[slot], self.records[slot] = 0, None
        return True

    def insert(self, record: list) -> None:
        """Add a record whose digest is not in the index."""
        waiting = [record]
        while waiting:
            left = self._place(waiting.pop())
            if left is not None:
                waiting += [left, *self.live()]
                self._clear(2 * (self.mask + 1))

    def _place(self, record: list) -> list | None:
        """Put the record into a slot; the record left over if none is free."""
        mark, bucket, second = self._places(record[0])
        for b in (bucket, second):
            for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                if self.records[slot] is None:
                    self.prints[slot], self.records[slot] = mark, record
                    return None
        for move in range(self.MAX_MOVES):
            slot = bucket * self.SLOTS + move % self.SLOTS
            self.prints[slot], mark = mark, self.prints[slot]
            self.records[slot], record = record, self.records[slot]
            bucket = self._other(bucket, mark)
            for free in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.records[free] is None:
                    self.prints[free], self.records[free] = mark, record
                    return None
        return record

    def live(self) -> Iterator[list]:
        return (r for r in self.records if r is not None)


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the SHA-256 digest of the normalised text of every row."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per digest of a batch, so that a text with very many copies
    reaches its shard as a few rows."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("copies", "sum")])
        yield from table.select(["digest", "doc_id_min", "copies_sum"]).rename_columns(["digest", "doc_id", "copies"]).to_batches()


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run each shard's changes through an index of its own; rows come sorted
    by shard, insertions before withdrawals."""
    index, current = CuckooIndex(), None
    done: list = []

    def batch_of(rows):
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
            ["digest", "keep_id", "group_size"])

    for batch in batches:
        for shard, withdrawn, digest, doc_id, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if shard != current:
                done.extend(index.live())
                index, current = CuckooIndex(), shard
                if len(done) >= 10_000:
                    yield batch_of(done)
                    done = []
            if withdrawn:
                index.remove(digest)
            elif (known := index.find(digest)) is None:
                index.insert([digest, doc_id, copies])
            else:
                known[1], known[2] = _smaller(known[1], doc_id), known[2] + copies
    done.extend(index.live())
    yield batch_of(done)


def update_index(index: DataFrame | None, added: DataFrame | None = None,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after adding the texts ``added`` and then deleting the texts
    ``withdrawn`` (both as ``text_keys`` returns them): digest, keep_id (the
    smallest id with that text) and group_size."""
    ship_package((index if index is not None else added).sparkSession)
    changes = []
    if index is not None:
        changes.append(index.select(F.lit(False).alias("withdrawn"), "digest", F.col("keep_id").alias("doc_id"),
                                    F.col("group_size").alias("copies")))
    for keys, gone in ((added, False), (withdrawn, True)):
        if keys is not None:
            entries = keys.select("digest", "doc_id", F.lit(1).cast("long").alias("copies")).mapInArrow(_combined, ENTRY_SCHEMA)
            changes.append(entries.select(F.lit(gone).alias("withdrawn"), "digest", "doc_id", "copies"))
    rows = changes[0]
    for more in changes[1:]:
        rows = rows.unionByName(more)
    return (rows.select(F.pmod(F.xxhash64("digest"), F.lit(SHARDS)).alias("shard"), "withdrawn", "digest", "doc_id", "copies")
            .repartition("shard").sortWithinPartitions("shard", "withdrawn")
            .mapInArrow(_indexed, INDEX_SCHEMA))


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of equal texts: doc_id, keep_id, group_size, kept and
    text_sha256. The row with the smallest id of its group is kept."""
    keys = stored(text_keys(docs, id_col, text_col), "text-keys")
    groups = update_index(None, added=keys)
    # A text with very many copies makes one join key hot; adaptive execution
    # splits that partition of the left side.
    return keys.join(groups, "digest", "left").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
