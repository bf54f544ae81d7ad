"""Merkle manifests: against a plain recursion over the rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ebbtide.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if row[f] is None else str(row[f]) for f in manifest.FIELDS]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(nodes):
    """The last node, and each start node's siblings from the bottom up."""
    paths, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for begin in range(0, len(nodes), 8):
            run = nodes[begin:begin + 8]
            for k in range(len(run)):
                for start in spans[begin + k]:
                    paths[start].append((run[:k], run[k + 1:]))
        spans = [sum(spans[b:b + 8], []) for b in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[b:b + 8]) for b in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """{leaf: (subroot, root, digest of the proof)}"""
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = climb([top for top, _ in trees])
    out = {}
    for g, (top, paths), rest in zip(order, trees, above):
        for (*_, leaf), path in zip(sorted(groups[g]), paths):
            out[leaf] = (top, root, digest(*["".join(a + b) for a, b in path + rest]))
    return out


def found(built, wanted=None):
    rows = manifest.proofs(built, wanted).select("leaf", "subroot", "root", manifest.proof_digest().alias("proof"), manifest.folded(F.col("leaf")).alias("again")).collect()
    assert all(r["again"] == r["root"] for r in rows)
    return {r["leaf"]: (r["subroot"], r["root"], r["proof"]) for r in rows}


@pytest.mark.parametrize("groups", [1, 3, 11])
def test_proofs_of_groups_of_all_sizes(spark, groups):
    sizes = [1, 8, 9, 64, 65, 2, 7, 1, 1, 30, 513]
    rows = [(1000 * g + i, f"text {i}", None if g == 0 else f"l{g}", None if i % 3 else "wiki", i)
            for g, size in enumerate(sizes[-groups:]) for i in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA)
    built = manifest.write_manifest(docs)
    want = expected(docs.collect())
    assert found(built) == want
    some = docs.filter("doc_id % 10 = 3").select("doc_id")
    asked = {leaf_of(r) for r in docs.filter("doc_id % 10 = 3").collect()}
    assert found(built, some) == {leaf: proof for leaf, proof in want.items() if leaf in asked}


def test_a_changed_copy_leads_elsewhere(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", "web", 6) for i in range(20)], SCHEMA)
    copy = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, F.lower("text")).otherwise(F.col("text")))
    rows = manifest.proofs(manifest.write_manifest(docs, carried={"copy": copy})).select("id", (manifest.folded(F.col("copy")) == F.col("root")).alias("same")).collect()
    assert sorted(r["id"] for r in rows if not r["same"]) == [7] and len(rows) == 20


def test_repeated_rows_nulls_and_no_rows(spark):
    rows = [(1, "same", "en", None, None)] * 20 + [(None, None, None, None, None), (1, "", "en", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.proofs(manifest.write_manifest(docs)).select("leaf", "root", manifest.folded(F.col("leaf")).alias("again")).collect()
    assert len(got) == 22 and all(r["again"] == r["root"] for r in got)
    assert manifest.proofs(manifest.write_manifest(docs.limit(0))).count() == 0
