"""Prepare a training corpus from the documents of a data folder.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and
returns the documents that go on, with the columns they came with; the last one
returns their tokens. Rows that repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import bytepair, decontaminate, exact, near, quality
from ebbtide.llm.queries import ranks_path
from ebbtide.llm.storage import stored
from ebbtide.sources.tables import read_table

#: Documents that score below this are taken for junk.
LEAST_QUALITY = 0.5


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` whose id is (left_semi) or is not (left_anti) in ``ids``."""
    ids = ids.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), how)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled texts call junk."""
    voters = quality.fit(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, voters, "_quality").filter(F.col("_quality") >= LEAST_QUALITY).drop("_quality")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with equal texts."""
    return _only(docs, exact.duplicates(docs).filter("kept"), "left_semi")


def distinct_enough(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, near.near_duplicates(docs).filter("kept"), "left_semi")


def no_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _only(docs, decontaminate.benchmark_matches(docs, read_table(spark, data_dir, "benchmark")), "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = bytepair.decode(bytepair.encode(docs.select("doc_id", "text"), ranks_path()), ranks_path())
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), bytepair.as_numbers().alias("token_ids"),
                          F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_enough),
    ("benchmark decontamination", no_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
