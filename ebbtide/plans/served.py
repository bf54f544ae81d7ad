"""Checks of a model against the customers' stored snapshots.

Where rows pair by customer and time, a customer with very many rows is spread
over many tasks (see ``operators.nearest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import preset
from ebbtide.operators.metrics import roc_auc, score_counts
from ebbtide.operators.nearest import nearest_in_time
from ebbtide.operators.ranking import exclusive_prefix


def served_outcomes(predictions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Discrimination and calibration of served probabilities per model version
    and week, each judged by the customer's next labelled snapshot.

    ``served`` counts all successful predictions, ``matched`` those with a later
    labelled snapshot; the other figures rest on the matched ones alone.
    """
    served = predictions.filter((F.col("status") == "success") & F.col("churn_probability").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("customer_id", "served_at", "model_version", "churn_probability")
    labelled = snapshots.filter(F.col(preset.LABEL).isin(0, 1)).select("customer_id", "event_timestamp", "event_id", preset.LABEL)
    judged = nearest_in_time(served, labelled, "customer_id", "served_at", "event_timestamp", "event_id", later=True, strict=True)
    churned = F.col(f"nearest.{preset.LABEL}")
    keys = ["model_version", "week_start"]
    # One row per distinct probability carries all that the figures need.
    counts = judged.groupBy("model_version", F.date_trunc("week", "served_at").cast("date").alias("week_start"), F.col("churn_probability").alias("p")).agg(
        F.count(F.lit(1)).alias("served"), F.count_if(churned == 1).alias("pos"), F.count_if(churned == 0).alias("neg"))
    p, pos, neg = F.col("p"), F.col("pos"), F.col("neg")
    totals = exclusive_prefix(counts, keys, "p", ["neg"]).groupBy(*keys).agg(
        F.sum("served").alias("served"), F.sum(pos + neg).alias("matched"), F.sum(pos).alias("_pos"), F.sum(neg).alias("_neg"),
        F.sum(p * (pos + neg)).alias("_p"), F.sum(pos * (1 - p) * (1 - p) + neg * p * p).alias("_squares"),
        F.sum(pos * (F.col("neg_below").cast("double") + neg * 0.5)).alias("_ranked"))
    matched = F.col("matched").cast("double")
    return totals.select(
        *keys, "served", "matched", F.try_divide("_p", matched).alias("mean_probability"), F.try_divide("_pos", matched).alias("churn_rate"),
        F.try_divide("_squares", matched).alias("brier"),
        F.try_divide("_ranked", F.col("_pos").cast("double") * F.col("_neg")).alias("auc"))


def serving_skew(requests: DataFrame, stored: DataFrame, names: list[str] = preset.FEATURES) -> DataFrame:
    """Per model feature, how the values requests were scored on differ from the
    customer's last stored ones at that moment.

    ``requests``: customer_id, received_at, features. ``stored``: customer_id,
    event_timestamp, event_id, features. Requests without an earlier stored row
    are left out.
    """
    pairs = nearest_in_time(requests.select("customer_id", "received_at", "features"), stored, "customer_id", "received_at", "event_timestamp", "event_id") \
        .filter(F.col("nearest").isNotNull()).select("features", F.col("nearest.features").alias("kept"))
    # One wide aggregate: a row per pair, not a row per pair and feature.
    means = [F.count(F.lit(1)).alias("pairs")]
    for i in range(len(names)):
        served, kept = F.col("features")[i], F.col("kept")[i]
        means += [F.avg(served).alias(f"s{i}"), F.avg(kept).alias(f"k{i}"), F.avg(F.abs(served - kept)).alias(f"d{i}")]
    return pairs.agg(*means).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col("pairs"), F.col(f"s{i}").alias("mean_serving"), F.col(f"k{i}").alias("mean_stored"),
                 F.col(f"d{i}").alias("mean_abs_difference")) for i, name in enumerate(names)])))


def weak_segments(scores: DataFrame, snapshots: DataFrame, attributes: list[str] = preset.TEXT_ATTRIBUTES,
                  threshold: float = preset.DECISION_THRESHOLD) -> DataFrame:
    """How well each model version serves every customer group.

    A group is one attribute with a value, or two attributes with a value each
    (``attribute_2`` and ``value_2`` are NULL for the former); rows without the
    value are in none. ``auc_gap`` compares with all rows of the version, and
    ``missed_share`` is the part of the churners that score below ``threshold``.
    """
    def group(first, second=None):
        value = F.col(first) if second is None else F.when(F.col(second).isNotNull(), F.col(first))
        none = F.lit(None).cast("string")
        return F.when(value.isNotNull(), F.struct(
            F.lit(first).alias("attribute_1"), F.col(first).alias("value_1"),
            (none if second is None else F.lit(second)).alias("attribute_2"), (none if second is None else F.col(second)).alias("value_2")))

    groups = [group(a) for a in attributes] + [group(a, b) for i, a in enumerate(attributes) for b in attributes[i + 1:]]
    rows = scores.select("event_id", "model_version", "score", preset.LABEL).join(snapshots.select("event_id", *attributes), "event_id") \
        .select("model_version", "score", preset.LABEL, F.inline(F.array_compact(F.array(*groups))))
    keys = ["model_version", "attribute_1", "value_1", "attribute_2", "value_2"]
    pos, neg = F.col("pos"), F.col("neg")
    figures = exclusive_prefix(score_counts(rows, keys), keys, "_score", ["neg"]).groupBy(*keys).agg(
        F.sum(pos + neg).alias("snapshots"), F.sum(pos).cast("double").alias("_pos"), F.sum(neg).alias("_neg"),
        F.sum(pos * (F.col("neg_below").cast("double") + neg * 0.5)).alias("_ranked"),
        F.sum(F.when(F.col("_score") < threshold, pos).otherwise(0)).alias("_missed"))
    overall = roc_auc(scores, ["model_version"]).select("model_version", F.col("auc").alias("_overall"))
    auc = F.try_divide("_ranked", F.col("_pos") * F.col("_neg"))
    return figures.join(overall, "model_version").select(
        *keys, "snapshots", auc.alias("auc"), (auc - F.col("_overall")).alias("auc_gap"), F.try_divide("_missed", "_pos").alias("missed_share"))
