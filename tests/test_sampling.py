"""Seeded samples, splits, folds and scaling: exact rules recomputed in plain
Python, and independence from partitioning."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from ebbtide import jobs
from ebbtide.operators import sampling


def h(event_id: str, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{event_id}".encode()).hexdigest()[:8], 16)


def test_sample_rows_are_smallest_hashes(spark, sf_dir):
    got = [r["event_id"] for r in jobs.sample_rows(spark, sf_dir).collect()]
    ids = [r["event_id"] for r in jobs.feature_matrix(spark, sf_dir).select("event_id").collect()]
    want = sorted(ids, key=lambda e: (h(e), e))[: min(500, len(ids))]
    assert sorted(got) == sorted(want)


def test_split_rule_and_partition_independence(spark, sf_dir):
    m = jobs.feature_matrix(spark, sf_dir)
    got = {r["event_id"]: r["split"] for r in sampling.stratified_split(m).collect()}
    again = {r["event_id"]: r["split"] for r in sampling.stratified_split(m.repartition(7)).collect()}
    assert got == again
    rows = m.select("event_id", "label").collect()
    for label in {r["label"] for r in rows}:
        ids = sorted((r["event_id"] for r in rows if r["label"] == label), key=lambda e: (h(e), e))
        n = len(ids)
        n_test = math.ceil(0.2 * n)
        n_val = math.ceil(0.25 * (n - n_test))
        for i, e in enumerate(ids):
            want = "test" if i < n_test else "validation" if i < n_test + n_val else "train"
            assert got[e] == want


def test_folds_balanced(spark, sf_dir):
    folds = jobs.stratified_folds(spark, sf_dir)
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in {r["label"] for r in sizes}:
        counts = [r["count"] for r in sizes if r["label"] == label]
        assert max(counts) - min(counts) <= 1


def test_split_profile_counts(spark, sf_dir):
    prof = {r["split"]: r for r in jobs.split_profile(spark, sf_dir).collect()}
    assert set(prof) == {"train", "validation", "test", "all"}
    assert sum(prof[s]["rows"] for s in ("train", "validation", "test")) == prof["all"]["rows"]


def test_standardize_train_moments(spark, sf_dir):
    scaled = jobs.standardize(spark, sf_dir).filter(F.col("split") == "train")
    stats = scaled.agg(*[F.avg(F.col("scaled")[i]).alias(f"m{i}") for i in range(32)],
                       *[F.stddev_pop(F.col("scaled")[i]).alias(f"s{i}") for i in range(32)]).first()
    for i in range(32):
        assert stats[f"m{i}"] == pytest.approx(0.0, abs=1e-9)
        assert stats[f"s{i}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s{i}"] == pytest.approx(0.0, abs=1e-12)


@pytest.mark.parametrize("name,sql_name", [("sample_rows", "SAMPLE_ROWS_SQL"), ("stratified_split", "STRATIFIED_SPLIT_SQL"),
                                           ("split_profile", "SPLIT_PROFILE_SQL"),
                                           ("stratified_folds", "STRATIFIED_FOLDS_SQL")])
def test_matches_sql(spark, sf_dir, duck, name, sql_name):
    from ebbtide.plans import oracle_sql as o

    from compare import assert_same_rows

    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck.execute(getattr(o, sql_name)).df())
