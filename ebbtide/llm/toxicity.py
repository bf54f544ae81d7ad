"""Toxic text by a convolutional classifier over hashed word embeddings.

A word's vector is the sum of three table rows, picked by hashes of the word,
its beginning and its end, so that unseen forms of a word are still known.
Filters over one, two and three neighbouring words are reduced to their
largest response in the text, and a logistic layer weighs those. The network
is trained in numpy on at most ``MAX_LABELLED`` texts. A part of them is held
back to set a threshold for each language, told by its common words; scores
are shifted so that 0.5 is the threshold of the text's language.

Defined results: null, empty and blank texts score as texts without a toxic
word; without labels every score is 0; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.labelled import guess_language, labelled_rows, squash, words_of
from ebbtide.session import ship_package

#: Labelled texts to learn from.
MAX_LABELLED = 6000
ROWS = 1 << 15
SIZE = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
EPOCHS = 6
#: False alarms that weigh as much as one missed toxic text.
MISS = 1


class WordRows(dict):
    """Table rows of the words seen last, packed into one number each."""

    LIMIT = 300_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        packed = 0
        for part in ("=" + word, "<" + word[:6], ">" + word[-5:]):
            packed = packed << 16 | zlib.crc32(part.encode("utf-8", "surrogatepass")) % ROWS
        self[word] = packed
        return packed


WORD_ROWS = WordRows()


def table_rows(words: list[str]) -> np.ndarray:
    """(words, 3) row numbers, with blanks at the end so that every filter fits."""
    packed = np.fromiter(map(WORD_ROWS.__getitem__, words), np.int64, len(words))
    rows = np.stack((packed >> 32, packed >> 16 & 0xFFFF, packed & 0xFFFF), axis=1)
    return np.concatenate((rows, np.full((max(WIDTHS), 3), ROWS)))


class Network:
    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        # Near zero, so that words never trained on hardly move a score.
        self.table = random.normal(0, 0.01, (ROWS + 1, SIZE)).astype(np.float32)
        self.table[ROWS] = 0
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.offsets = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = random.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(-1)
        self.thresholds: dict[str, float] = {}

    def pooled(self, rows: np.ndarray, block: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of every filter and the word where it begins."""
        best, where = np.full(len(self.weights), -np.inf, np.float32), np.zeros(len(self.weights), np.int64)
        count = len(rows) - max(WIDTHS) + 1
        for start in range(0, count, block):
            size = min(block, count - start)
            words = self.table[rows[start:start + size + max(WIDTHS) - 1]].sum(axis=1)
            found = np.concatenate([sum(words[k:k + size] @ f[k] for k in range(len(f))) for f in self.filters], axis=1)
            at = found.argmax(axis=0)
            top = found[at, np.arange(len(at))]
            better = top > best
            best[better], where[better] = top[better], at[better] + start
        return best, where

    def logit(self, rows: np.ndarray) -> float:
        return float(np.maximum(self.pooled(rows)[0] + self.offsets, 0) @ self.weights + self.bias)

    def train(self, texts: list[np.ndarray], labels: np.ndarray, rate: float = 0.05, seed: int = 2) -> None:
        """Adagrad, one text at a time; only the words that gave a filter's
        largest response change."""
        random = np.random.default_rng(seed)
        parts = [self.offsets, self.weights, *self.filters]
        seen = [np.full_like(p, 0.1) for p in parts]
        table_seen = np.full(ROWS + 1, 0.1, np.float32)
        bias_seen = 0.1
        # Both classes weigh the same in all.
        share = labels.mean()
        weight = np.where(labels > 0, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
        for _ in range(EPOCHS):
            for i in random.permutation(len(texts)):
                rows = texts[i]
                best, where = self.pooled(rows)
                hidden = np.maximum(best + self.offsets, 0)
                error = weight[i] * (squash(hidden @ self.weights + self.bias) - labels[i])
                inner = error * self.weights * (hidden > 0)
                steps = [inner, error * hidden + 1e-4 * self.weights]
                touched, moved = [], []
                for n, f in enumerate(self.filters):
                    part = slice(n * FILTERS, (n + 1) * FILTERS)
                    at = where[part][None, :] + np.arange(len(f))[:, None]
                    words = self.table[rows[at]].sum(axis=2)
                    steps.append(words.transpose(0, 2, 1) * inner[part])
                    change = f.transpose(0, 2, 1) * inner[part][None, :, None]
                    touched.append(rows[at].ravel())
                    moved.append(np.repeat(change.reshape(-1, SIZE), 3, axis=0))
                for p, s, step in zip(parts, seen, steps):
                    s += step * step
                    p -= rate * step / np.sqrt(s)
                bias_seen += error * error
                self.bias -= np.float32(rate * error / np.sqrt(bias_seen))
                touched, moved = np.concatenate(touched), np.concatenate(moved)
                np.add.at(table_seen, touched, (moved * moved).mean(axis=1))
                np.add.at(self.table, touched, -rate * moved / np.sqrt(table_seen[touched])[:, None])
                self.table[ROWS] = 0

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, languages: list[str], least: int = 10) -> None:
        """Per language, the threshold that costs least, a quarter into the gap
        above the clean texts, as texts with few toxic words lie low; a missed
        toxic text costs as much as ``MISS`` false alarms. A language with few
        examples of either class takes the common threshold."""
        languages = np.array(languages)
        for language in ("", *sorted(set(languages) - {""})):
            own = languages == language if language else np.ones(len(labels), bool)
            x, y = logits[own], labels[own]
            if language and min(y.sum(), len(y) - y.sum()) < least or not len(y):
                continue
            order = np.argsort(x)
            x, y = x[order], y[order]
            costs = MISS * np.concatenate(([0], np.cumsum(y))) + (len(y) - y.sum()) - np.concatenate(([0], np.cumsum(1 - y)))
            best = int(costs.argmin())
            edges = np.concatenate(([x[0] - 1], x, [x[-1] + 1]))
            self.thresholds[str(language)] = float(0.75 * edges[best] + 0.25 * edges[best + 1])

    def score(self, text: str | None) -> float:
        words = words_of(text or "")
        threshold = self.thresholds.get(guess_language(words), self.thresholds.get("", 0.0))
        return float(squash(np.float64(self.logit(table_rows(words)) - threshold)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = MAX_LABELLED) -> Network | None:
    """Train on the labelled documents; every fifth one sets the thresholds."""
    ship_package(docs.sparkSession)

    def described(batches):
        for batch in batches:
            words = [words_of(t or "") for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "language": map(guess_language, words),
                                "rows": [table_rows(w).astype(np.uint16).tobytes() for w in words]})

    rows = labelled_rows(docs, labels, label, limit).mapInPandas(described, "label int, language string, rows binary").collect()
    if not rows:
        return None
    texts = [np.frombuffer(r[2], np.uint16).reshape(-1, 3).astype(np.int64) for r in rows]
    truth = np.array([r[0] for r in rows])
    held = np.arange(len(rows)) % 5 == 4
    network = Network()
    network.train([t for t, h in zip(texts, held) if not h], truth[~held])
    judged = held if held.any() else ~held
    network.calibrate(np.array([network.logit(t) for t, h in zip(texts, judged) if h]), truth[judged],
                      [r[1] for r, h in zip(rows, judged) if h])
    return network


def score(docs: DataFrame, network: Network | None, into: str = "score") -> DataFrame:
    """``docs`` with the toxicity score (0 to 1) of every text in column ``into``."""
    ship_package(docs.sparkSession)
    if network is None:
        return docs.withColumn(into, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(into, judge("text"))
