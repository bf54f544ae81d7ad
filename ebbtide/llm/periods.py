"""Runs of words that repeat with a period, as loops of a generator or copied
menus leave them.

A run is a longest stretch of words in which every word equals the one a period
earlier, at least ``LEAST_TIMES`` periods long. They are found with a suffix
automaton of the words: its states form a tree, and the states of all endings of
the text so far lie on one path to the root. Reading on word by word, the path
of each new ending is recoloured with its place, as the access operation of a
link-cut tree does. The colours met on the way tell where parts of that path
ended last. If such a part is at least as long as the distance between both
ends, the text between repeats with that distance as its period; the place where
it is met last is the run's end. The tree is finished before the walk, so
preferred paths are kept as stacks along heavy paths, without rotations.

Only stretches where three-word sequences keep returning at short distance can
hold a run; all others are passed over before the automaton is built.

Defined results: null, empty and blank texts have no runs and collapse to an
empty text; rows that repeat an id get a result each; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.shingles import MULTIPLIER, mix
from ebbtide.session import ship_package

LEAST_TIMES = 4
LEAST_WORDS = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: every state's longest length and suffix link, and the
    state of each beginning of ``words``."""
    moves: list[dict] = [{}]
    size, link, ends, last = [0], [-1], [], 0
    for word in words:
        new = len(size)
        size.append(size[last] + 1)
        link.append(0)
        moves.append({})
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at >= 0:
            old = moves[at][word]
            if size[old] > size[at] + 1:
                # Split off the shorter strings of the state, which now end here too.
                split = len(size)
                size.append(size[at] + 1)
                link.append(link[old])
                moves.append(moves[old].copy())
                while at >= 0 and moves[at].get(word) == old:
                    moves[at][word] = split
                    at = link[at]
                link[old] = split
                old = split
            link[new] = old
        last = new
        ends.append(new)
    return size, link, ends


def _heads(size: list[int], link: list[int]) -> list[int]:
    """The top state of each state's heavy path."""
    order = np.argsort(size, kind="stable")[1:].tolist()
    weight, heavy = [1] * len(size), [0] * len(size)
    for state in reversed(order):
        weight[link[state]] += weight[state]
    for state in order:
        above = link[state]
        if not heavy[above] or weight[state] > weight[heavy[above]]:
            heavy[above] = state
    heads = list(range(len(size)))
    for state in order:
        if heavy[link[state]] == state and link[state]:
            heads[state] = heads[link[state]]
    return heads


def repetitions(words: list) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the runs in ``words``."""
    size, link, ends = _automaton(words)
    heads = _heads(size, link)
    painted = defaultdict(list)  # per heavy path: (length down to which, place), the top part last
    last_seen: dict[tuple[int, int], int] = {}
    for place, state in enumerate(ends):
        below = -1
        while state:
            stack, length, parts = painted[heads[state]], size[state], []
            while stack and stack[-1][0] <= length:
                parts.append(stack.pop())
            if stack and (not parts or parts[-1][0] < length):
                parts.append((length, stack[-1][1]))
            stack.append((length, place))
            for shared, before in reversed(parts):
                if before != below:
                    below, period = before, place - before
                    if shared >= period:
                        last_seen[place - shared - period + 1, period] = place
            state = link[heads[state]]
    for (start, period), end in last_seen.items():
        length = end - start + 1
        if length >= max(LEAST_WORDS, LEAST_TIMES * period):
            yield start, length, period


def _distances(hashes: np.ndarray) -> np.ndarray:
    """How far back the three words that end at each place (from the third on)
    occurred before; very far if never."""
    triples = mix(mix(hashes[:-2] * MULTIPLIER + hashes[1:-1]) * MULTIPLIER + hashes[2:])
    order = np.argsort(triples, kind="stable")
    far = np.full(len(triples), len(triples) + 1)
    again = triples[order[1:]] == triples[order[:-1]]
    far[order[1:][again]] = (order[1:] - order[:-1])[again]
    return far


def _stretches(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and behind-the-last index of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], near.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def candidates(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, stop) of words outside of which no run can lie.

    A run of period q has at least 3 q - 2 consecutive places whose last three
    words occurred q words earlier or less.
    """
    if len(hashes) < LEAST_WORDS:
        return []
    far = _distances(hashes)
    found: list[tuple[int, int]] = []
    for first, stop in zip(*_stretches(far <= len(far))):
        most = (stop - first + 2) // 3
        if stop - first < 3 or far[first:stop].min() > most:
            continue
        for begin, end in zip(*_stretches(far[first:stop] <= most)):
            period = (end - begin + 2) // 3
            if end - begin >= 3 and far[first + begin:first + end].min() <= period:
                start, end = max(0, first + begin - period), first + end + 2
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((int(start), int(end)))
    return found


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words, by start and period."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return sorted((start + first, length, period) for first, stop in candidates(hashes)
                  for start, length, period in repetitions(words[first:stop]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join(word for word, stays in zip(words, keep.tolist()) if stays) if runs else b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, runs (start, length and period in words, by start and
    period) and collapsed: the words joined by single blanks, each run cut down
    to its first period."""
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                found = word_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(_collapsed(words, found).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
