"""Serving-monitor aggregates over a prediction log: cumulative histograms,
counters, latency quantiles and risk tiers.

Each is one map-side combined aggregate; histograms count every bound in the
same pass and are unpivoted afterwards, so the output size is fixed by the
bounds, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import preset
from ebbtide.functions.features import risk_tier


def _is_success(status: str = "status"):
    return F.col(status) == F.lit("success")


def cumulative_histogram(df: DataFrame, value: str, bounds: list[float]) -> DataFrame:
    """Rows with value <= each bound (cumulative), plus '+Inf' for every row.

    ``le`` is the bound written as text ('0.1', ..., '1.0', '+Inf').
    """
    v = F.col(value)
    cols = [F.count_if(v <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    cols.append(F.count(F.lit(1)).alias(f"b{len(bounds)}"))
    counts = df.agg(*cols)
    labels = [str(float(b)) for b in bounds] + ["+Inf"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(lab).alias("le"), F.col(f"b{i}").cast("long").alias("count")) for i, lab in enumerate(labels)
    ])).alias("_h")).select("_h.le", "_h.count")


def served_probabilities(log: DataFrame) -> DataFrame:
    return log.filter(_is_success() & F.col("churn_probability").isNotNull())


def score_histogram(log: DataFrame, bounds: list[float] = preset.SCORE_BUCKETS) -> DataFrame:
    return cumulative_histogram(served_probabilities(log), "churn_probability", bounds)


def latency_histogram(log: DataFrame, bounds: list[float] = preset.LATENCY_BUCKETS) -> DataFrame:
    return cumulative_histogram(log.filter(_is_success()), "latency_seconds", bounds)


def counter_columns(high_risk: float = preset.HIGH_RISK_PROBABILITY):
    ok = _is_success()
    p = F.col("churn_probability")
    return [
        F.count_if(ok).alias("success_requests"),
        F.count_if(F.col("status") == F.lit("error")).alias("error_requests"),
        F.count_if(ok & (p > F.lit(high_risk))).alias("high_risk"),
    ]


def scoring_counters(log: DataFrame, high_risk: float = preset.HIGH_RISK_PROBABILITY) -> DataFrame:
    ok = _is_success()
    return log.agg(
        *counter_columns(high_risk),
        F.sum(F.when(ok, F.col("churn_probability"))).alias("probability_sum"),
        F.sum(F.when(ok, F.col("latency_seconds"))).alias("latency_sum"),
    )


def latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per endpoint and UTC day (rank error
    about rows/accuracy), with exact request counts."""
    ok = log.filter(_is_success())
    q = F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy)
    out = ok.groupBy("endpoint", F.to_date(F.col("served_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return out.select("endpoint", "day", "requests",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def tiered_predictions(log: DataFrame, registry: DataFrame,
                       default_threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """Decision flag (against the version's threshold) and risk tier per served row.

    The registry holds one row per model version, so it is broadcast.
    """
    thresholds = registry.select("model_version", F.col("decision_threshold").alias("_thr"))
    rows = served_probabilities(log).join(F.broadcast(thresholds), "model_version", "left")
    p = F.col("churn_probability")
    thr = F.coalesce(F.col("_thr"), F.lit(default_threshold))
    return rows.select(
        "log_id", F.round(p, 4).alias("churn_probability"),
        (p >= thr).alias("churn_prediction"), risk_tier(p).alias("risk_tier"),
    )


def risk_tier_counts(log: DataFrame) -> DataFrame:
    rows = served_probabilities(log).withColumn("risk_tier", risk_tier(F.col("churn_probability")))
    counts = rows.groupBy("model_version", "risk_tier").agg(F.count(F.lit(1)).alias("predictions"))
    totals = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, "model_version").select(
        "model_version", "risk_tier", "predictions",
        (F.col("predictions") / F.col("_all").cast("double")).alias("share"))
