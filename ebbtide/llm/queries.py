"""The operations of this package over the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document or page
(for benchmark matches: per match) with small columns that describe the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import bytepair, decontaminate, exact, lines, near, pages, quality, repeats, sharding, toxicity, warc
from ebbtide.llm.storage import new_folder
from ebbtide.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    """The byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _remainder(modulus: int) -> Column:
    """Splits documents into parts that depend on the id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without the held-out quarter."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    voters = quality.fit(docs, labels.filter(_remainder(4) != 2))
    scored = quality.score(docs.select("doc_id", "text"), voters)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def document_benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in documents that hold a benchmark item."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays."""
    return exact.duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt without the held-out fifth."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    network = toxicity.fit(docs, labels.filter(_remainder(5) != 0))
    scored = toxicity.score(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that
    the ids decode to."""
    tokens = bytepair.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path())
    return bytepair.decode(tokens.select("doc_id", "token_ids"), ranks_path()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe its records."""
    path = new_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        F.regexp_extract(warc.header_field("WARC-Refers-To"), r"(\d+)>$", 1).cast("long").alias("refers_to"), "verified")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes and more
    that occur more than once."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Spread the documents over 40 shards of near equal size, starting from the
    files that hold them now, and describe where each one lies."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1)
    now = F.coalesce(F.nullif(part, F.lit("")).cast("int"), F.lit(0))
    written = sharding.reshard(read_table(spark, data_dir, "documents"), now, shards, new_folder(spark, "shards"))
    return written.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return pages.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, lines.update_index(None, added=docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
