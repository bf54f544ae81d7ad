"""Runs of repeated words: against a search through all periods."""

from __future__ import annotations

import random

import pytest

from ebbtide.llm import periods


def expected(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                run = words[start:i + q]
                if len(run) >= max(6, 4 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                    found.append((start, len(run), q))
                start = None
    return sorted(found)


@pytest.mark.parametrize("kinds", [1, 2, 3, 5, 30])
def test_runs_of_random_words(kinds):
    rng = random.Random(kinds)
    for _ in range(400):
        words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            begin, period = rng.randrange(60), rng.randint(1, 6)
            for i in range(begin + period, min(len(words), begin + rng.randint(0, 40))):
                words[i] = words[i - period]
        assert periods.word_runs(words) == expected(words)


def test_a_very_long_text():
    block = [b"w%d" % i for i in range(9000)]
    assert periods.word_runs([b"x"] + block * 5 + [b"y"]) == [(1, 45000, 9000)]


def test_texts_are_cut_down_to_one_period(documents):
    docs = documents("a b a b a b a b c", None, "", " \n", "no run here", "ha " * 9, "Ha ha ha ha ha ha")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periods.collapse_runs(docs).collect()}
    assert got == {0: ([(0, 8, 2)], "a b c"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "no run here"),
                   5: ([(0, 9, 1)], "ha"), 6: ([], "Ha ha ha ha ha ha")}
    assert periods.collapse_runs(documents()).count() == 0
