"""A content-addressed web archive.

Each page becomes a WARC record. The archive keeps every distinct payload once,
under its SHA-256 digest, and the exact header of every record beside it.
Reading joins them back into the original records and checks each payload
against its digest.

Of records with equal payloads of at least ``min_revisit`` bytes, the one with
the largest page id is the response and the others revisit it; all shorter
ones are responses.

Defined results: null html is an empty payload; rows that repeat the largest id
are responses too; a row without an id revisits an equal one that has an id;
a null url is an empty target; an empty table gives an empty archive; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored


def write_archive(pages: DataFrame, path: str, min_revisit: int = 1000) -> None:
    """Write ``path``/payloads (digest, payload) and ``path``/headers (page_id,
    digest, header)."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Equal payloads meet inside each task first, so a much-copied page
    # reaches its group as a few rows.
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    keys = stored(rows.select("page_id", "url", "digest", F.length("payload").cast("long").alias("size"),
                              F.sha1("payload").alias("sha1")), "archive-keys")
    newest = keys.groupBy("digest").agg(F.max("page_id").alias("newest"))
    revisit = (F.col("size") >= min_revisit) & ~F.col("page_id").eqNullSafe(F.col("newest"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("newest"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.col("size").cast("string")))
    keys.join(newest, "digest").select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, header, payload and verified (whether the
    payload still has its digest)."""
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("verified", F.unhex(F.sha2("payload", 256)) == F.col("digest"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest", "left").select("page_id", "header", "payload", "verified")


def header_field(name: str):
    """A field of the column ``header``; null when the record has none."""
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
