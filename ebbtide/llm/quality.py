"""Text quality by vote of the nearest labelled texts.

A text is described by the weights of its words, hashed to ``WORDS`` places, by
the shares of its character patterns (three signs of the kinds lower case, upper
case, digit, blank, line end, punctuation, bar, symbol) and by how much its words
and phrases repeat. A singular value decomposition of the labelled texts'
descriptions, in which words weigh more than the rest, gives the latent space. Every
document is compared with all labelled vectors, block by block, and the labels
of the ``NEIGHBOURS`` nearest vote, weighted by cosine similarity.

The labelled vectors are broadcast; their number is bounded by ``MAX_LABELLED``.

Defined results: null, empty and blank texts are described by zeros and get the
mean vote; without any labels every score is 0.5; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import sys
import unicodedata
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.labelled import labelled_rows, words_of
from ebbtide.session import ship_package

#: Labelled texts that may vote.
MAX_LABELLED = 6000
NEIGHBOURS = 25
DIMENSIONS = 64
BLOCK = 256
KINDS = 8
FIGURES = KINDS ** 3 + 6
WORDS = 4096
#: Weight of the words in the latent space; all other figures together weigh 1.
WORD_WEIGHT = 2


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    def kind(char: str) -> int:
        if char == "\n":
            return 4
        if char == "|":
            return 6
        group = unicodedata.category(char)
        return {"Lu": 1, "Nd": 2}.get(group, {"L": 0, "M": 0, "N": 2, "Z": 3, "C": 3, "P": 5}.get(group[0], 7))

    table = np.array([kind(chr(c)) for c in range(0x3000)], np.uint8)
    for symbol in "#$%&*":
        table[ord(symbol)] = 7
    return np.concatenate((table, np.zeros(sys.maxunicode + 1 - len(table), np.uint8)))


def describe(text: str | None) -> np.ndarray:
    """Pattern shares, repetition and word weights of a whole text."""
    out = np.zeros(FIGURES + WORDS, np.float32)
    words = (text or "").split()
    if not words:
        return out
    kinds = _kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
    if len(kinds) > 2:
        patterns = np.bincount(kinds[:-2] * KINDS * KINDS + kinds[1:-1] * KINDS + kinds[2:], minlength=KINDS ** 3)
        out[:KINDS ** 3] = np.sqrt(patterns / (len(kinds) - 2))
    n = len(words)
    lines = text.split("\n")
    out[KINDS ** 3:FIGURES] = (
        sum(map(str.__eq__, words[1:], words)) / n, 1 - len(set(words)) / n,
        1 - len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1), 1 - len(set(lines)) / len(lines),
        min(len(text) / n, 40) / 40, 1 / np.sqrt(n))
    if counts := Counter(words_of(text)):
        places = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORDS for w in counts), np.int64, len(counts))
        weights = np.bincount(places, 1 + np.log(np.fromiter(counts.values(), np.float64, len(counts))), WORDS)
        out[FIGURES:] = weights / np.linalg.norm(weights)
    return out


def main_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """The first right singular vectors of ``rows``, as columns, by subspace iteration."""
    axes = np.random.default_rng(0).standard_normal((rows.shape[1], count + 10)).astype(np.float32)
    for _ in range(4):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return axes @ turn[:count].T


class Voters:
    """Labelled texts in the latent space."""

    def __init__(self, described: np.ndarray, labels: np.ndarray):
        self.mean = described.mean(axis=0)
        centred = described - self.mean
        spread = np.sqrt(np.einsum("ij,ij->j", centred, centred) / len(centred))
        self.scale = 1 / (spread + np.float32(0.01))
        for part, weight in ((slice(FIGURES), 1), (slice(FIGURES, None), WORD_WEIGHT)):
            self.scale[part] *= weight / (np.linalg.norm(spread[part] * self.scale[part]) or 1)
        centred *= self.scale
        self.axes = main_axes(centred, min(DIMENSIONS, len(centred)))
        self.labels = labels.astype(np.float32)
        # The rows are centred and scaled already; doing it again would take their memory twice more.
        self.vectors = self._directions(centred)

    def _directions(self, scaled: np.ndarray) -> np.ndarray:
        latent = scaled @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def place(self, described: np.ndarray) -> np.ndarray:
        return self._directions((described - self.mean) * self.scale)

    def score(self, described: np.ndarray) -> np.ndarray:
        cosines = self.place(described) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3) ** 4
        return (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = MAX_LABELLED) -> Voters | None:
    """Voters from the labelled documents; the texts are described where they lie."""
    ship_package(docs.sparkSession)

    def described(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "described": [zlib.compress(describe(t).tobytes(), 1) for t in batch["text"]]})

    rows = labelled_rows(docs, labels, label, limit).mapInPandas(described, "label int, described binary").collect()
    if not rows:
        return None
    found = np.empty((len(rows), FIGURES + WORDS), np.float32)
    for i, row in enumerate(rows):
        found[i] = np.frombuffer(zlib.decompress(row[1]), np.float32)
    return Voters(found, np.array([r[0] for r in rows]))


def score(docs: DataFrame, voters: Voters | None, into: str = "score") -> DataFrame:
    """``docs`` with the quality score (0 to 1) of every text in column ``into``."""
    ship_package(docs.sparkSession)
    if voters is None:
        return docs.withColumn(into, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def vote(texts: pd.Series) -> pd.Series:
        blocks = [shared.value.score(np.stack([describe(t) for t in texts.iloc[i:i + BLOCK]])) for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return docs.withColumn(into, vote("text"))
