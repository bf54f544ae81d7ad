"""Drift jobs against reference SQL, and worked cases on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from ebbtide import jobs
from ebbtide.plans import oracle_sql as o

from compare import assert_same_rows


@pytest.mark.parametrize("name,sql", [("feature_histogram", o.FEATURE_HISTOGRAM_SQL),
                                      ("psi_own_edges", o.PSI_OWN_EDGES_SQL),
                                      ("psi_baseline_edges", o.PSI_BASELINE_EDGES_SQL)])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck.execute(sql).df())


def _slices(spark, base, recent):
    rows = [("baseline", None if v is None else float(v)) for v in base] + [("recent", float(v)) for v in recent]
    return spark.createDataFrame(rows, "slice string, monthly_charges double")
