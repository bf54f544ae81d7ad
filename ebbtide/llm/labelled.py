"""A bounded set of labelled texts to fit a classifier on."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Very frequent words of each language, enough to tell the languages apart.
COMMON_WORDS = {
    "de": "der die das und den von zu mit ist nicht",
    "en": "the of and to in is that it for was",
    "es": "el los las que y en un por con del",
    "fr": "le les des et est une dans qui pour au",
}
_LANGUAGE_OF = {word: lang for lang, words in COMMON_WORDS.items() for word in words.split()}


def guess_language(words: list[str]) -> str:
    """The language whose common words are the most frequent; "" for none."""
    counts: dict[str, int] = {}
    for word in words:
        if lang := _LANGUAGE_OF.get(word):
            counts[lang] = counts.get(lang, 0) + 1
    return max(sorted(counts), key=counts.get, default="")


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, picked by a hash of
    the id so that the choice does not depend on the layout of the tables."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")).orderBy(F.xxhash64("_id"), "_id").select("text", "label")


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
