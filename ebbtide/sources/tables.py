"""Named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there
    yet (works for any file system Spark can read)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's default parallelism) when its input splits are fewer, so that
    per-row parsing uses every core. Large inputs already have many splits and
    are returned unchanged (no shuffle)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns behind a generator boundary.

    The optimizer pushes a filter below a projection by substituting the
    projected expressions into the filter, so an expensive computed column
    (a parsed payload, a list of validation errors) is evaluated twice. A
    generator (``inline`` of a one-element array) stops that substitution.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
