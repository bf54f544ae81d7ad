"""Feature job against its reference SQL, plus edge cases on built rows."""

from __future__ import annotations

import os

import pytest

from ebbtide.plans.features import build_features, flatten_payload, payload_quality
from ebbtide.plans.oracle_sql import FEATURE_TABLE_SQL, FLAT_SNAPSHOTS_SQL, PAYLOAD_QUALITY_SQL
from ebbtide.sources.tables import read_table

from compare import assert_same_rows, duck_views


def test_flatten_matches_sql(spark, sf_dir, duck):
    got = flatten_payload(read_table(spark, sf_dir, "raw_events"))
    assert_same_rows(got, duck.execute(FLAT_SNAPSHOTS_SQL).df(), key=["event_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_quality_matches_sql(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = payload_quality(read_table(spark, data, "raw_events"))
    assert_same_rows(got, duck_views(data).execute(PAYLOAD_QUALITY_SQL).df(), key=["attribute", "day"])


def test_feature_table_matches_sql(spark, sf_dir, duck):
    got = build_features(read_table(spark, sf_dir, "raw_events"))
    assert_same_rows(got, duck.execute(FEATURE_TABLE_SQL).df(), key=["event_id"])


def test_incremental_refresh_equals_full_rebuild(spark, sf_dir, scratch):
    from ebbtide import jobs
    from ebbtide.plans import features as fp

    merged = jobs.feature_refresh_incremental(spark, sf_dir)
    added = jobs.append_messages(spark, sf_dir, os.path.join(scratch, "raw"), os.path.join(scratch, "q"))
    raw_all = read_table(spark, sf_dir, "raw_events").select(*fp.ENVELOPE, "payload").unionByName(
        added.select(*fp.ENVELOPE, "payload"))
    full = build_features(raw_all)
    assert merged.count() == full.count() == merged.select("event_id").distinct().count()
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_feature_queries_match_sql(spark, sf_dir, duck):
    from ebbtide import jobs
    from ebbtide.plans import oracle_sql as o

    cases = {
        "ratio_features": o.RATIO_FEATURES_SQL, "score_features": o.SCORE_FEATURES_SQL,
        "categorical_encodings": o.CATEGORICAL_ENCODINGS_SQL,
        "rolling_window_features": o.ROLLING_WINDOW_FEATURES_SQL, "clean_snapshots": o.CLEAN_SNAPSHOTS_SQL,
        "dataset_profile": o.DATASET_PROFILE_SQL, "churn_rate_by_segment": o.CHURN_RATE_BY_SEGMENT_SQL,
        "time_slices": o.TIME_SLICES_SQL, "feature_matrix": o.FEATURE_MATRIX_SQL,
    }
    for name, sql in cases.items():
        assert_same_rows(getattr(jobs, name)(spark, sf_dir), duck.execute(sql).df())


def test_feature_table_on_odd_rows(spark, odd_dir):
    from compare import duck_views

    got = build_features(read_table(spark, odd_dir, "raw_events"))
    assert_same_rows(got, duck_views(odd_dir).execute(FEATURE_TABLE_SQL).df(), key=["event_id"])
