"""Nearest-in-time pairing against a search through all rows, and the checks of
served predictions built on it."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from compare import assert_same_rows
from ebbtide import jobs, preset
from ebbtide.operators.nearest import nearest_in_time
from ebbtide.plans import oracle_sql as o

START = dt.datetime(2026, 11, 1)


def _rows(rng, count):
    """Few keys and times, so that ties, repeats and gaps of many blocks occur."""
    return [(rng.choice(["hot", "hot", "b", "c", None]), None if rng.random() < 0.1 else START + dt.timedelta(seconds=rng.choice([0, 1, 59, 60, 61, 4000]) + 60 * rng.randrange(5)),
             f"{rng.randrange(40):02d}") for _ in range(count)]


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_nearest_equals_a_search_through_all_rows(spark, later, strict):
    rng = random.Random(5)
    left, right = _rows(rng, 80), _rows(rng, 60)
    got = nearest_in_time(spark.createDataFrame(left, "k string, at timestamp, name string"),
                          spark.createDataFrame(right, "k string, seen timestamp, id string"),
                          "k", "at", "seen", "id", later=later, strict=strict, block_seconds=60).collect()

    def want(key, at):
        if key is None or at is None:
            return None
        able = [(t, i) for k, t, i in right if k == key and t is not None
                and (t > at if later else t < at) | (t == at and not strict)]
        return (min if later else max)(able, default=None)

    def order(row):
        return tuple(str(v) for v in row)

    found = sorted(((r["k"], r["at"], r["name"], r["nearest"] and (r["nearest"]["seen"], r["nearest"]["id"])) for r in got), key=order)
    assert found == sorted(((k, t, n, want(k, t)) for k, t, n in left), key=order)


def test_nearest_of_empty_tables(spark):
    rows = spark.createDataFrame([("a", START, "x")], "k string, at timestamp, id string")
    assert nearest_in_time(rows, rows.limit(0), "k", "at", "at", "id").first()["nearest"] is None
    assert nearest_in_time(rows.limit(0), rows, "k", "at", "at", "id").count() == 0


def test_served_outcomes_match_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.served_outcomes(spark, sf_dir), duck.execute(o.SERVED_OUTCOMES_SQL).df(), key=["model_version", "week_start"])


def test_weak_segments_match_sql(spark, sf_dir, duck):
    key = ["model_version", "attribute_1", "value_1", "attribute_2", "value_2"]
    assert_same_rows(jobs.weak_segments(spark, sf_dir), duck.execute(o.WEAK_SEGMENTS_SQL).df(), key=key)


def test_serving_skew_equals_a_search_through_all_rows(spark, small_dir):
    customers = {(r["request_id"], r["received_at"]): r["customer_id"] for r in jobs.request_defaults(spark, small_dir).collect()}
    vectors = {r["event_id"]: r["features"] for r in jobs.feature_matrix(spark, small_dir).collect()}
    history = defaultdict(list)
    for r in jobs.feature_table(spark, small_dir).select("customer_id", "event_timestamp", "event_id").collect():
        if r["event_timestamp"] is not None:
            history[r["customer_id"]].append((r["event_timestamp"], r["event_id"]))
    pairs = []
    for r in jobs.serving_features(spark, small_dir).collect():
        earlier = [h for h in history[customers[r["request_id"], r["received_at"]]] if h[0] <= r["received_at"]]
        if earlier:
            pairs.append((r["features"], vectors[max(earlier)[1]]))
    assert pairs
    got = {r["feature"]: r for r in jobs.serving_skew(spark, small_dir).collect()}
    assert list(got) == preset.FEATURES
    for i, name in enumerate(preset.FEATURES):
        row = got[name]
        assert row["pairs"] == len(pairs)
        assert row["mean_serving"] == pytest.approx(sum(a[i] for a, _ in pairs) / len(pairs))
        assert row["mean_stored"] == pytest.approx(sum(b[i] for _, b in pairs) / len(pairs))
        assert row["mean_abs_difference"] == pytest.approx(sum(abs(a[i] - b[i]) for a, b in pairs) / len(pairs))
