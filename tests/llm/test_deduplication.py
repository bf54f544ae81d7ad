"""Exact, near and passage deduplication against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from ebbtide.llm import exact, near, repeats
from ebbtide.llm.components import components
from ebbtide.llm.exact import CuckooIndex


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=5)) for _ in range(count))


def test_cuckoo_index_inserts_deletes_and_grows():
    index, digests = CuckooIndex(), [os.urandom(32) for _ in range(3000)]
    for n, digest in enumerate(digests):
        index.insert([digest, n, 1])
    assert all(index.find(d)[1] == n for n, d in enumerate(digests))
    assert index.find(os.urandom(32)) is None
    assert all(index.remove(d) for d in digests[::2]) and not index.remove(digests[0])
    assert [index.find(d) is not None for d in digests] == [n % 2 == 1 for n in range(3000)]


def test_equal_texts_keep_the_smallest_id(documents):
    docs = documents((5, "a  b"), (3, "a\tb"), (9, "A b"), (7, None), (6, ""), (8, " "), (None, "a b"), (3, "a\tb"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.duplicates(docs).collect()}
    assert got == {(5, 3, 4, False), (3, 3, 4, True), (None, 3, 4, False), (9, 9, 1, True), (7, 6, 2, False), (6, 6, 2, True), (8, 8, 1, True)}
    assert exact.duplicates(documents()).count() == 0


def test_index_updates(documents):
    keys = [exact.text_keys(documents(*rows)) for rows in (("x", "y"), ((7, "y"), (8, "z")), ("x",))]
    first = exact.update_index(None, added=keys[0])
    second = exact.update_index(first, added=keys[1], withdrawn=keys[2])
    assert sorted((r.keep_id, r.group_size) for r in second.collect()) == [(1, 2), (8, 1)]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i + 1, i) for i in range(10, 30)]
    star = [(i, 1) for i in range(40, 60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "high long, low long")).collect()}
    assert found == {i: 10 for i in range(10, 31)} | {i: 1 for i in (1, *range(40, 60))}


def test_near_duplicates_match_all_pairs(documents):
    rows = [words(1, 200)]
    for n in range(40):
        text = rows[n // 3].split()
        for at in random.Random(n).sample(range(len(text)), 3 + n % 5):
            text[at] = f"new{n}x{at}"
        rows.append(" ".join(text))
    rows += [rows[4].upper(), "", None, " \n", "two words", "Two words", words(9, 200)]

    def shingles(text):
        text = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(text[i:i + 3]) for i in range(len(text) - 2)} or ({tuple(text)} if text else set())

    sets = [shingles(t) for t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near.near_duplicates(documents(*rows), 3, 85).collect()}
    assert [got[i].component_id for i in range(len(rows))] == group
    assert [got[i].n_shingles for i in range(len(rows))] == [len(s) for s in sets]
    assert near.near_duplicates(documents()).count() == 0


def test_members_of_a_large_group_are_not_all_compared(documents, monkeypatch):
    def edited(text, places, mark):
        text = text.split()
        for at in places:
            text[at] = f"{mark}x{at}"
        return " ".join(text)

    # Every variant is just too far from the centre, and has one close copy.
    centre, rows, compared, agreeing = words(1, 200), [], [], near._agreeing
    for n in range(60):
        variant = edited(centre, range(5 + n % 25, 200, 33), f"v{n}")
        rows += [variant, edited(variant, [3], f"c{n}")]

    def counted(pairs, *others):
        compared.append(pairs.count())
        return agreeing(pairs, *others)

    monkeypatch.setattr(near, "_agreeing", counted)
    got = {r.doc_id: r.component_id for r in near.near_duplicates(documents(*rows, centre), 3, 85).collect()}
    assert got == {i: i - i % 2 for i in range(121)}
    assert sum(compared) < 15 * len(rows)  # all pairs: 60 times


def test_repeated_passages_match_all_windows(documents):
    length = 40
    shared, more = words(1, 30), words(2, 12)
    rows = [words(3, 20) + shared + words(4, 9), shared[15:90], "é" * 70 + more, more + words(5, 9) + more[:50], "short", None, "", "ab" * 90,
            words(6, 40), words(7, 8) + shared[30:71] + "x", (50, "same row " * 9), (50, "same row " * 9)]
    docs = documents(*rows)
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen: dict[bytes, int] = {}
    for data in [(r.text or "").encode() for r in docs.collect()]:
        for i in range(len(data) - length + 1):
            seen[data[i:i + length]] = seen.get(data[i:i + length], 0) + 1
    for row in repeats.remove_repeats(docs, length).collect():
        data = texts[row.doc_id]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            gone[i:i + length] |= seen[data[i:i + length]] > 1
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert row.n_removed == gone.sum() and row.n_bytes == len(data)
    assert repeats.remove_repeats(documents()).count() == 0
