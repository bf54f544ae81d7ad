"""Removal of long passages that occur more than once in a corpus.

A byte goes when it lies in a stretch of ``length`` bytes that also starts at
another place, in the same document or elsewhere. Texts count as UTF-8 bytes;
stretches never cross documents, may overlap, and are judged on the input.

Sorting every suffix would need a row of ``length`` bytes for every byte of the
corpus. Here only positions picked by content stand for the suffixes around
them (``windows.window_groups``): equal stretches pick the same position.

1. Group all stretches that share a picked position, and hash the bytes they
   cover together. Equal hashes: every stretch of those groups is repeated.
2. Where a picked position recurs in different surroundings (the edges of
   repeated passages), cut one group of each kind into cells of ``CELL``
   starts. Equal cells are repeated as a whole; a cell whose common core occurs
   nowhere else holds no repeated stretch.
3. Only in the remaining cells is every single stretch compared.

Defined results: null counts as empty; texts shorter than ``length`` stay whole;
rows repeated in full lose all their long stretches, as they repeat each other;
rows with one id and different texts are separate documents; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored
from ebbtide.llm.windows import WindowHashes, window_groups
from ebbtide.session import ship_package

CELL = 16
KEY = ["doc_id", "crc"]
#: Stored steps take about as much room as the texts, so they are packed more tightly.
compact = partial(stored, codec="zstd")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("data"))


def _record(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _groups(texts: DataFrame, length: int) -> DataFrame:
    """One row per picked position: the document, the first start, how many
    starts follow, the position, its hash and the hash of the whole group."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data in zip(batch.column(0), batch.column(1)):
                data = data.as_py()
                crc = zlib.crc32(data)
                for first, last, gram, covered, place in window_groups(np.frombuffer(data, np.uint8), length, length // 4):
                    yield _record({
                        "doc_id": pa.array([doc_id.as_py()] * len(first), pa.int64()), "crc": pa.array(np.full(len(first), crc)),
                        "first": pa.array(first.astype(np.int32)), "more": pa.array((last - first).astype(np.int16)),
                        "place": pa.array(place.astype(np.int16)), "gram": pa.array(gram.view(np.int64)),
                        "covered": pa.array(covered.view(np.int64))})

    return texts.mapInArrow(_joined(found), "doc_id long, crc long, first int, more short, place short, gram long, covered long")


def _joined(step):
    """Gather the small batches that ``step`` yields into larger ones."""

    def run(batches):
        waiting, rows = [], 0
        for batch in step(batches):
            waiting.append(batch)
            rows += len(batch)
            if rows >= 20_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return run


def _excerpts(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The bytes around each group in ``edges``: from CELL - 1 bytes before its
    first start to as many after its last stretch, inside the document."""
    keyed = texts.withColumn("crc", F.crc32("data"))
    begin = F.greatest(F.col("first") - CELL + 1, F.lit(0))
    return keyed.join(edges, KEY).select(
        *KEY, "first", "more", "place", "gram", begin.alias("begin"),
        F.expr(f"substring(data, greatest(first - {CELL - 1}, 0) + 1, first + more + {length + CELL - 1} - greatest(first - {CELL - 1}, 0))").alias("excerpt"))


def _cells(first: int, more: int, place: int) -> Iterator[tuple[int, int]]:
    """Number and first start of the cells that hold the group's starts; cells
    are counted back from the picked position."""
    anchor = first + place
    for cell in range((anchor - first - more) // CELL, (anchor - first) // CELL + 1):
        yield cell, anchor - CELL * cell - CELL + 1


def _cell_hashes(excerpts: DataFrame, length: int) -> DataFrame:
    def found(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["excerpt"], np.uint8)
                hashes, begin = WindowHashes(data), row["begin"]
                numbers, starts = (np.array(x, np.int64) for x in zip(*_cells(row["first"], row["more"], row["place"])))
                low, high = starts - begin, starts - begin + CELL - 1
                inside = (low >= 0) & (high + length <= len(data))
                core = hashes.of(np.maximum(high, 0), np.minimum(low + length, len(data)))
                # A cell cut off by the end of its document has no whole hash.
                whole = np.where(inside, hashes.of(np.maximum(low, 0), np.minimum(high + length, len(data))), np.uint64(0))
                n = len(starts)
                yield _record({
                    "doc_id": pa.array([row["doc_id"]] * n, pa.int64()), "crc": pa.array(np.full(n, row["crc"])),
                    "first": pa.array(np.full(n, row["first"], np.int32)), "start": pa.array(starts.astype(np.int32)),
                    "cell": pa.array(numbers.astype(np.int16)), "gram": pa.array(np.full(n, row["gram"])),
                    "core": pa.array(core.view(np.int64)), "whole": pa.array(whole.view(np.int64), mask=~inside)})

    return excerpts.mapInArrow(_joined(found), "doc_id long, crc long, first int, start int, cell short, gram long, "
                                               "core long, whole long")


def _stretch_hashes(excerpts: DataFrame, length: int) -> DataFrame:
    """Every stretch that starts in the listed cells."""

    def found(batches):
        for batch in batches:
            for row in batch.to_pylist():
                hashes = WindowHashes(np.frombuffer(row["excerpt"], np.uint8))
                starts = (np.array(row["starts"], np.int64)[:, None] + np.arange(CELL)).ravel() - row["begin"]
                starts = starts[(starts >= 0) & (starts + length < len(hashes.sums))]
                n = len(starts)
                yield _record({
                    "doc_id": pa.array([row["doc_id"]] * n, pa.int64()), "crc": pa.array(np.full(n, row["crc"])),
                    "start": pa.array((starts + row["begin"]).astype(np.int32)),
                    "stretch": pa.array(hashes.of(starts, starts + length).view(np.int64))})

    return excerpts.mapInArrow(_joined(found), "doc_id long, crc long, start int, stretch long")


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The first place of every key, and whether it occurs at another one."""
    place = F.struct(*KEY, "start")
    return rows.groupBy(*key).agg(F.min(place).alias("low"), (F.min(place) != F.max(place)).alias("repeated"))


def repeated_stretches(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, crc, begin, end) of stretches to remove; they may overlap."""
    texts = _texts(docs)
    groups = compact(_groups(texts, length), "stretch-groups")
    kinds = groups.groupBy("covered").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY, "first", "more", "place", "gram")).alias("one"))
    kinds = compact(kinds, "group-kinds")
    copied = groups.join(kinds.filter("copies > 1").select("covered"), "covered", "left_semi").select(
        *KEY, F.col("first").alias("begin"), (F.col("first") + F.col("more") + length).alias("end"))

    varied = kinds.groupBy("one.gram").agg(F.count("*").alias("n")).filter("n > 1").select(F.col("gram").alias("_gram"))
    edges = kinds.select("one.*").join(varied, F.col("gram") == F.col("_gram"), "left_semi")
    excerpts = compact(_excerpts(texts, edges, length), "excerpts")

    cells = compact(_cell_hashes(excerpts, length), "cells")
    cell = ["gram", "cell", "core"]
    cell_kinds = compact(_repeated(cells, *cell, "whole"), "cell-kinds")
    whole = cells.join(cell_kinds.filter("repeated and whole is not null").select(*cell, "whole"), [*cell, "whole"], "left_semi").select(
        *KEY, F.col("start").alias("begin"), (F.col("start") + CELL - 1 + length).alias("end"))

    # A cell without a whole hash differs from all others of its core.
    places = F.struct(*KEY, "start")
    open_cores = cells.groupBy(*cell).agg(F.min(places).alias("a"), F.max(places).alias("b")).filter("a <> b").select(*cell)
    known = cell_kinds.filter("whole is not null").select(*cell, "whole", "low")
    loose = cells.filter("whole is null").select(*cell, "whole", places.alias("low"))
    chosen = known.union(loose).join(open_cores, cell, "left_semi").select("low.*").distinct()
    starts = (cells.join(chosen, [*KEY, "start"], "left_semi").groupBy(*KEY, "first")
              .agg(F.collect_set("start").alias("starts")))
    stretches = compact(_stretch_hashes(excerpts.join(starts, [*KEY, "first"]), length), "stretches")
    single = stretches.join(_repeated(stretches, "stretch").filter("repeated").select("stretch"), "stretch", "left_semi").select(
        *KEY, F.col("start").alias("begin"), (F.col("start") + length).alias("end"))
    return copied.union(whole).union(single)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without its repeated stretches: doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept (the remaining bytes, which may
    begin or end inside a character)."""
    ship_package(docs.sparkSession)
    cuts = repeated_stretches(docs, length).groupBy(*KEY).agg(F.collect_list(F.struct("begin", "end")).alias("cuts"))

    def cut(batches):
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for data, found in zip(batch.column(1), batch.column(2)):
                data = data.as_py()
                size = len(data)
                sizes.append(size)
                if not found.is_valid:
                    removed.append(0), spans.append(0), kept.append(data)
                    continue
                begin, end = (found.values.field(k).to_numpy() for k in (0, 1))
                depth = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size]
                gone = depth > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield _record({"doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                           "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    texts = _texts(docs).withColumn("crc", F.crc32("data"))
    own = cuts.toDF("cut_id", "cut_crc", "cuts")
    return (texts.join(own, texts.doc_id.eqNullSafe(own.cut_id) & (texts.crc == own.cut_crc), "left").select("doc_id", "data", "cuts")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
