"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbtide.session import shared_base

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: While a table is stored: what was shuffled for it leaves the disks when it is
#: written, and rows go to Python in batches of 4 MB. A worker holds a batch of
#: texts several times over, with all that is made from it.
WHILE_STORED = {SHUFFLE_CLEANUP: "true", BATCH_BYTES: str(4 << 20)}


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir`` (scheme kept, so that any
    file system Spark knows will do)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_base(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the queries in this block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, its
    lineage cut, and safe when an executor is lost. Its shuffled rows are dropped
    then; otherwise a job of many steps holds those of all steps at once.
    ``codec`` compresses the files in another way than the session does."""
    path = new_folder(df.sparkSession, label)
    with _settings(df.sparkSession, WHILE_STORED):
        df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)
