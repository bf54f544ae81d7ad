"""Shared lines: against plain Python, and after additions and deletions."""

from __future__ import annotations

import re
from array import array
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ebbtide.llm import lines


def expected(rows):
    """{doc_id: (lines, dropped, kept)} by the rule itself."""
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(split), len(split) - len(kept), "\n".join(kept))
    return out


def found(docs, index):
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in lines.drop_repeated_lines(docs, index).collect()}


ROWS = [
    (5, "A line that returns\nown words of five\nshort"), (7, "  a LINE that returns\t\nshort\nown words of seven"),
    (2, "first line of two\nA line that returns\nA line that returns"), (8, None), (9, ""), (11, "\n\n"),
    (12, "Ärger mit Öl\nstraße ohne ende"), (13, "ärger mit öl\nSTRAßE ohne ende "), (14, "Ärger mit Öl"), (15, "\x1cA line that returns"),
]


def test_rule_on_odd_rows(documents):
    docs = documents(*ROWS)
    assert found(docs, lines.update_index(None, added=docs)) == expected(ROWS)


def test_whole_texts_of_a_corpus(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    assert found(docs, lines.update_index(None, added=docs)) == expected([tuple(r) for r in docs.collect()])


def test_deleted_documents_give_lines_back(documents):
    many = [(100 + i, f"common line number {i % 7}\nline of document {i} alone") for i in range(60)]
    first, second = documents(*ROWS), documents(*many)
    index = lines.update_index(lines.update_index(None, added=first), added=second)
    assert found(first.union(second), index) == expected(ROWS + many)
    index = lines.update_index(index, deleted=documents((2, ""), *[(100 + i, "") for i in range(7)]))
    left = [r for r in ROWS + many if r[0] != 2 and not 100 <= r[0] < 107]
    docs = documents(*left)
    assert found(docs, index) == expected(left)
    # The filters hold what a fresh index would hold, no more and no less.
    fresh = lines.update_index(None, added=docs)

    def marks(index):
        return {r["shard"]: sorted(m for m in array("H", bytes(r["marks"])) if m) for r in index.filters.collect() if any(bytes(r["marks"]))}

    assert marks(index) == marks(fresh)


def test_rows_without_id_and_clashing_columns(spark):
    rows = [(None, "a line that returns"), (None, "A LINE that returns"), (3, "a line that returns")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"high": F.lit("x"), "repeated": F.lit(1), "first": F.lit(2)})
    got = lines.drop_repeated_lines(docs, lines.update_index(None, added=docs))
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in got.collect()) == [(0, 1), (0, 1), (3, 0)]


def test_empty_table(documents):
    docs = documents()
    assert found(docs, lines.update_index(None, added=docs)) == {}


def test_filter_holds_inserted_numbers_until_deleted():
    rng = np.random.default_rng(3)
    numbers = rng.integers(-2**63, 2**63 - 1, 20_000)
    small = lines.CuckooFilter.of(numbers[:5000].tolist(), 5000)
    shards = np.full(len(numbers), 9)

    def held():
        return lines.ShardedFilters({9: small.marks.tobytes(), 4: array("H", bytes(8)).tobytes()}).may_hold(shards, numbers.copy())

    assert held()[:5000].all() and held()[5000:].mean() < 0.01
    for number in numbers[:2500].tolist():
        small.delete(number)
    assert held()[2500:5000].all() and held()[:2500].mean() < 0.01
    # A full filter says so instead of losing numbers.
    assert not all(map(small.insert, numbers.tolist()))
