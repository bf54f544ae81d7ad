"""Request validation, defaults, serving vectors and scoring, against a
plain-Python reference of the request rules and batch/stream equivalence."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ebbtide import jobs, preset
from ebbtide.plans import scoring
from ebbtide.sources.published import Workspace

DEC = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _num(v, kind):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        d = Decimal(str(v))
    elif isinstance(v, str) and DEC.match(v):
        d = Decimal(v)
    else:
        return None
    if kind == "int" and d != d.to_integral_value():
        return None
    return d


def _reference(body: str):
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ["body"], None
    errors = []
    cid = obj.get("customer_id")
    if not isinstance(cid, str) or not cid.strip():
        errors.append("customer_id")
    values = {"customer_id": cid if isinstance(cid, str) else None}
    for name, kind, lo, hi, default in preset.REQUEST_FIELDS:
        present = name in obj and obj[name] is not None
        val = _num(obj.get(name), kind) if present else None
        if present and val is None:
            errors.append(name)
        elif present and ((lo is not None and val < lo) or (hi is not None and val > hi)):
            errors.append(name)
        elif not present and default is None:
            errors.append(name)
        if not present and default is not None:
            values[name] = default
        else:
            values[name] = None if val is None else (int(val) if kind == "int" else float(val))
    return sorted(set(errors)), values


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_and_defaults_match_reference(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    table = pq.read_table(os.path.join(data, "scoring_requests.parquet")).to_pylist()
    keyed = {}
    for r in table:
        keyed.setdefault((r["request_id"], r["received_at"].replace(tzinfo=None)), set()).add(r["body"])
    # Rows whose key repeats with different bodies cannot be paired; skip them.
    bodies = {k: next(iter(v)) for k, v in keyed.items() if len(v) == 1}
    val = jobs.validate_requests(spark, data).collect()
    defaults = jobs.request_defaults(spark, data).collect()
    assert len(val) == len(defaults) == pq.read_metadata(os.path.join(data, "scoring_requests.parquet")).num_rows
    for row in val:
        key = (row["request_id"], row["received_at"])
        if key not in bodies:
            continue
        errors, _ = _reference(bodies[key])
        assert row["errors"] == errors, (bodies[key], row["errors"], errors)
        assert row["valid"] == (not errors)
    for row in defaults:
        key = (row["request_id"], row["received_at"])
        if key not in bodies:
            continue
        _, values = _reference(bodies[key])
        for name, _k, _lo, _hi, _d in preset.REQUEST_FIELDS:
            want = None if values is None else values[name]
            got = row[name]
            assert (got is None and want is None) or got == pytest.approx(want), (name, got, want)


def test_worked_serving_features(spark):
    # Requests made up for the test; the expected values are worked out beside them.
    new = {"customer_id": "A-17", "tenure_months": 3, "monthly_charges": 20.0, "total_charges": 50.0, "plan_encoded": 0,
           "contract_encoded": 0, "payment_encoded": 2, "num_logins_last_30d": 0, "num_features_used": 3, "last_login_days_ago": 60,
           "num_support_calls_3m": 2, "nps_score": 9}
    old = {"customer_id": "A-18", "tenure_months": 48, "monthly_charges": 98.0, "total_charges": 4704.0, "plan_encoded": 3,
           "contract_encoded": 2, "payment_encoded": 1, "num_logins_last_30d": 24, "num_features_used": 7, "last_login_days_ago": 0,
           "nps_score": 6}
    df = spark.createDataFrame([("new", 1, json.dumps(new)), ("old", 1, json.dumps(old))], "request_id string, batch_id long, body string") \
        .withColumn("received_at", F.current_timestamp())
    rows = {r["request_id"]: dict(zip(preset.FEATURES, r["features"])) for r in scoring.serving_features(df).collect()}
    want = {
        "new": {"charges_per_tenure": 20 / 4, "logins_per_feature": 0 / 4, "calls_per_tenure": 2 / 4, "is_dormant": 1,
                "is_promoter": 1, "is_detractor": 0, "is_long_tenure": 0, "rolling_avg_support_calls": 2, "prev_monthly_charges": 20},
        "old": {"charges_per_tenure": 98 / 49, "logins_per_feature": 24 / 8, "calls_per_tenure": 0, "is_dormant": 0,
                "is_promoter": 0, "is_detractor": 1, "is_long_tenure": 1, "rolling_avg_logins_30d": 24, "charges_change_pct": 0},
    }
    for request, values in want.items():
        assert {k: rows[request][k] for k in values} == pytest.approx(values), request


def test_threshold_comes_from_the_registry(spark, sf_dir, scratch):
    space = Workspace(spark, scratch)

    def decisions():
        return {(r["churn_prediction"], r["churn_probability"] >= 0.5) for r in jobs.batch_score(spark, sf_dir, space).filter("error is null").collect()}

    assert decisions() == {(True, True), (False, False)}
    registry = jobs.model_registry(spark, sf_dir)
    space.publish("model_registry", registry.withColumn("decision_threshold", F.lit(0.0)))
    assert decisions() == {(True, True), (True, False)}


def test_rollout_follows_the_registry(spark, sf_dir, scratch):
    space = Workspace(spark, scratch)
    rows = jobs.model_rollout(spark, sf_dir, space).collect()
    valid = jobs.validate_requests(spark, sf_dir).filter("valid").count()
    assert sum(r["requests"] for r in rows) == valid
    promoted = space.table("gate").first()["decision"] == "promote_model"
    versions = {(r["previous_version"], r["current_version"]) for r in rows}
    assert versions == {("14", "15" if promoted else "14")}
    # What scoring serves next is the version that the registry names now.
    served = jobs.batch_score(spark, sf_dir, space).filter("error is null").select("model_version").distinct().collect()
    assert [r["model_version"] for r in served] == [next(iter(versions))[1]]


def test_batch_score_one_row_per_request(spark, sf_dir):
    out = jobs.batch_score(spark, sf_dir)
    req = spark.read.parquet(os.path.join(sf_dir, "scoring_requests.parquet"))
    assert out.count() == req.count()
    bad = out.filter(F.col("error").isNull() & (F.col("churn_probability").isNull()
                                               | (F.size("top_risk_factors") != 5))).count()
    assert bad == 0
    assert out.filter(F.col("error").isNotNull() & F.col("churn_probability").isNotNull()).count() == 0
    tiers = out.filter(F.col("error").isNull()).select("churn_probability", "risk_tier").collect()
    for r in tiers:
        p = r["churn_probability"]
        assert r["risk_tier"] in {"low", "medium", "high", "critical"}
        assert (p < 0.25) <= (r["risk_tier"] in ("low", "medium"))


def test_stream_score_equals_batch(spark, sf_dir):
    batch = jobs.batch_score(spark, sf_dir)
    stream = jobs.stream_score(spark, sf_dir)
    cols = ["request_id", "received_at", "customer_id", "churn_probability", "churn_prediction", "risk_tier",
            "model_version", "error"]
    assert stream.count() == batch.count()
    assert stream.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_published_messages_round_trip(spark, sf_dir):
    msgs = jobs.publish_predictions(spark, sf_dir).collect()
    batch = jobs.batch_score(spark, sf_dir).collect()
    assert len(msgs) == len(batch)
    for m in msgs[:200]:
        obj = json.loads(m["value"])
        assert set(obj) == {"customer_id", "churn_probability", "churn_prediction", "risk_tier", "top_risk_factors",
                            "model_version", "error"}
        assert m["key"] == obj["customer_id"]


def test_stream_monitor_equals_batch(spark, sf_dir):
    got = {r["le"]: r for r in jobs.stream_monitor(spark, sf_dir).collect()}
    hist = {r["le"]: r["count"] for r in jobs.score_histogram(spark, sf_dir).collect()}
    counters = jobs.scoring_counters(spark, sf_dir).first()
    assert {k: v["count"] for k, v in got.items()} == hist
    for r in got.values():
        assert (r["success_requests"], r["error_requests"], r["high_risk"]) == (
            counters["success_requests"], counters["error_requests"], counters["high_risk"])


def test_model_roundtrip(spark, sf_dir):
    r = jobs.model_roundtrip(spark, sf_dir).first()
    assert r["max_margin_diff"] == 0.0 and r["fallback_label"] == "local" and r["features"] == 32


def test_customer_risk_scores_one_per_customer(spark, sf_dir):
    out = jobs.customer_risk_scores(spark, sf_dir)
    feats = jobs.feature_table(spark, sf_dir)
    assert out.count() == feats.select("customer_id").distinct().count() == out.select("customer_id").distinct().count()
    # The chosen snapshot is the customer's latest one.
    latest = feats.groupBy("customer_id").agg(F.max("event_timestamp").alias("t"))
    bad = out.join(latest, "customer_id").filter(
        F.col("t").isNotNull() & (F.col("event_timestamp").isNull() | (F.col("event_timestamp") != F.col("t")))).count()
    assert bad == 0


def test_stream_counters_match_batch(spark, sf_dir, scratch):
    from ebbtide.streaming import ingest as streaming_ingest
    from ebbtide.streaming import scoring as streaming

    ens, label = jobs.production_model(spark, sf_dir)
    schema = spark.read.parquet(os.path.join(sf_dir, "scoring_requests.parquet")).schema
    src = os.path.join(scratch, "req")
    spark.read.parquet(os.path.join(sf_dir, "scoring_requests.parquet")).repartition(3).write.parquet(src)
    stream = streaming_ingest.file_stream(spark, src, schema, max_files_per_trigger=1)
    sink, counters, ckpt = (os.path.join(scratch, n) for n in ("sink", "counters", "ckpt"))
    streaming.start_prediction_sink(scoring.batch_score(stream, ens, label), sink, counters, ckpt).awaitTermination()
    got = {r["le"]: r for r in streaming.running_counters(spark, counters).collect()}
    preds = spark.read.parquet(sink)
    ok = preds.filter(F.col("error").isNull())
    assert got["+Inf"]["count"] == ok.count() == got["+Inf"]["success_requests"]
    assert got["+Inf"]["error_requests"] == preds.filter(F.col("error").isNotNull()).count()
