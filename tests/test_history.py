"""History windows on rows built here: frame edges, same-second rows, NULL
times, and the window-before-cleaning order of the feature job."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ebbtide.operators.history import add_history_features
from ebbtide.plans.features import build_features

T0 = dt.datetime(2026, 12, 1, 0, 0, 0)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, event_id string, event_timestamp timestamp, x double")


def _history(df):
    out = add_history_features(df, rolling={"avg_x": "x"}, previous={"prev_x": "x"}, window_seconds=2_592_000)
    return {r["event_id"]: r for r in out.collect()}


def test_frame_edges_and_same_second(spark):
    rows = [
        ("c", "a", T0 - dt.timedelta(seconds=2_592_001), 1.0),   # just outside the frame of "d"
        ("c", "b", T0 - dt.timedelta(seconds=2_592_000), 2.0),   # exactly on the edge: inside
        ("c", "d", T0, 4.0),
        ("c", "e", T0 + dt.timedelta(microseconds=500), 8.0),   # same whole second as "d"
        ("c", "f", None, 16.0),
        ("c", "g", None, None),
        ("k", "h", T0, 32.0),
    ]
    got = _history(_rows(spark, rows))
    assert got["d"]["avg_x"] == pytest.approx((2 + 4 + 8) / 3)
    assert got["e"]["avg_x"] == got["d"]["avg_x"]
    assert got["a"]["avg_x"] == 1.0
    assert got["b"]["avg_x"] == pytest.approx(1.5)
    # NULL-time rows average over NULL-time rows only (NULL values skipped).
    assert got["f"]["avg_x"] == 16.0 and got["g"]["avg_x"] == 16.0
    # Previous by (time NULLS FIRST, id): f, g, a, b, d, e.
    assert got["f"]["prev_x"] is None and got["g"]["prev_x"] == 16.0
    assert got["a"]["prev_x"] is None and got["b"]["prev_x"] == 1.0
    assert got["d"]["prev_x"] == 2.0 and got["e"]["prev_x"] == 4.0
    assert got["h"]["prev_x"] is None and got["h"]["avg_x"] == 32.0


def test_hot_customer_matches_brute_force(spark):
    # One customer holding most rows, many sharing a second, plus NULL times.
    rows = []
    for i in range(400):
        ts = None if i % 37 == 0 else T0 + dt.timedelta(seconds=(i * 7919) % 5_000_000, microseconds=i % 3)
        rows.append(("hot", f"e{i:04d}", ts, float(i % 11)))
    for i in range(30):
        rows.append((f"c{i}", f"z{i:04d}", T0 + dt.timedelta(days=i), float(i)))
    got = _history(_rows(spark, rows))
    by_cust = {}
    for r in rows:
        by_cust.setdefault(r[0], []).append(r)
    for cust, items in by_cust.items():
        order = sorted(items, key=lambda r: (r[2] is not None, r[2] or T0, r[1]))
        for idx, r in enumerate(order):
            want_prev = order[idx - 1][3] if idx > 0 else None
            assert got[r[1]]["prev_x"] == want_prev
            if r[2] is None:
                frame = [o[3] for o in items if o[2] is None]
            else:
                s = int(r[2].replace(tzinfo=dt.timezone.utc).timestamp())
                frame = [o[3] for o in items if o[2] is not None
                         and s - 2_592_000 <= int(o[2].replace(tzinfo=dt.timezone.utc).timestamp()) <= s]
            vals = [v for v in frame if v is not None]
            assert got[r[1]]["avg_x"] == (pytest.approx(sum(vals) / len(vals)) if vals else None)


def test_windows_run_before_cleaning(spark):
    # Made-up snapshots of one customer: the 600 charge is cleaned out but
    # still is the previous charge of the next snapshot.
    base = {"customer_id": "C_1", "churned": 0, "tenure_months": 10, "num_support_calls_3m": 1}
    rows = []
    for i, charge in enumerate([50.0, 600.0, 70.0]):
        payload = json.dumps({**base, "monthly_charges": charge})
        rows.append((f"id{i}", "C_1", T0 + dt.timedelta(days=i), T0, payload))
    raw = spark.createDataFrame(rows, "event_id string, customer_id string, event_timestamp timestamp, "
                                      "ingested_at timestamp, payload string")
    got = {r["event_id"]: r for r in build_features(raw).collect()}
    assert set(got) == {"id0", "id2"}
    assert got["id0"]["prev_monthly_charges"] == 0.0
    assert got["id2"]["prev_monthly_charges"] == 600.0
    assert got["id2"]["charges_change_pct"] == pytest.approx((70 - 600) / 601)


def test_scoring_plan_has_no_key_shuffle(spark, sf_dir):
    from ebbtide import jobs

    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.batch_score(spark, sf_dir).explain()
    plan = buf.getvalue()
    assert "Physical Plan" in plan
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
