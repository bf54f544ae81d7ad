"""The feature job: raw snapshot events -> one feature row per kept snapshot.

Order of work: flatten the payload, derive ratio/score/encoding columns, add
customer-history windows over *all* flattened rows (so rows that cleaning drops
still feed their neighbours), clean, then fill NULL window values with 0.0.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import preset
from ebbtide.functions import features as fx
from ebbtide.functions.parse import number_text, typed_attributes
from ebbtide.operators.history import add_history_features
from ebbtide.sources.published import Workspace
from ebbtide.sources.tables import computed_once

log = logging.getLogger(__name__)

ENVELOPE = ["event_id", "customer_id", "event_timestamp", "ingested_at"]
FEATURE_TABLE_COLUMNS = ["event_id", "customer_id", "event_timestamp", *preset.FEATURES, preset.LABEL]


def payload_texts(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Envelope columns and the payload's 21 attributes as text, NULL where the
    payload lacks the key or holds null there."""
    # json_tuple parses each payload once into text fields. As a generator it
    # also keeps row filters on the attributes (cleaning) from being pushed
    # below the parse and re-parsing the payload once per filtered field.
    names = preset.FLAT_ATTRIBUTE_ORDER
    parsed = raw.select(*ENVELOPE, F.col(payload).alias("_payload"), F.json_tuple(F.col(payload), *names).alias(*names))
    return computed_once(parsed.select(*ENVELOPE, *[
        F.col(n) if n in preset.TEXT_ATTRIBUTES else number_text(F.col(n), F.col("_payload")).alias(n) for n in names]))


def flatten_payload(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Envelope columns as stored plus the 21 typed attributes of the payload.

    The payload is parsed once with every attribute as text; integers accept a
    number or decimal text truncated toward zero, decimals the same without
    truncation; junk, booleans and out-of-int-range values give NULL.
    """
    plain = payload_texts(raw, payload)
    return plain.select(*ENVELOPE, F.struct(*preset.FLAT_ATTRIBUTE_ORDER).alias("_s")).select(*ENVELOPE, *typed_attributes(F.col("_s")))


def payload_quality(raw: DataFrame) -> DataFrame:
    """Per payload attribute and day of ingestion: events, and how many of them
    lack the value, hold one that cannot be read, or one that later jobs refuse
    (outside the cleaning ranges) or recode (a category without its own code).

    Each event counts in at most one of the three. One aggregate over the days
    counts all attributes.
    """
    names = preset.FLAT_ATTRIBUTE_ORDER
    rows = payload_texts(raw).select(F.to_date("ingested_at").alias("day"), F.struct(*names).alias("_text")).select(
        "day", "_text", *typed_attributes(F.col("_text")))
    codes = {"plan": preset.PLAN_CODES, "contract_type": preset.CONTRACT_CODES, "payment_method": preset.PAYMENT_CODES}

    def unaccepted(name):
        if name in codes:
            return ~F.col(name).isin(*codes[name])
        if name in preset.RANGE_BOUNDS:
            return ~F.col(name).between(*preset.RANGE_BOUNDS[name])
        return F.lit(False)

    counts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("events"), *[
        F.struct(F.lit(n).alias("attribute"), F.count_if(F.col("_text")[n].isNull()).alias("missing"),
                 F.count_if(F.col("_text")[n].isNotNull() & F.col(n).isNull()).alias("unreadable"),
                 F.count_if(unaccepted(n)).alias("unaccepted")).alias(n) for n in names])
    return counts.select("day", "events", F.inline(F.array(*names))).select("attribute", "day", "events", "missing", "unreadable", "unaccepted")


def add_snapshot_features(flat: DataFrame) -> DataFrame:
    """Ratio features, flags, scores, labels and fixed categorical codes."""
    return flat.withColumns({**fx.ratio_columns(), **fx.score_columns(), **fx.encoding_columns()})


def add_window_features(df: DataFrame) -> DataFrame:
    """30-day rolling means and the previous charge, per customer."""
    out = add_history_features(
        df,
        key="customer_id", ts="event_timestamp", row_id="event_id",
        rolling={"rolling_avg_logins_30d": "num_logins_last_30d",
                 "rolling_avg_support_calls": "num_support_calls_3m"},
        previous={"prev_monthly_charges": "monthly_charges"},
        window_seconds=preset.ROLLING_WINDOW_SECONDS,
    )
    prev = F.col("prev_monthly_charges")
    return out.withColumn(
        "charges_change_pct",
        F.try_divide(F.col("monthly_charges") - prev, prev + F.lit(1.0)),
    )


def keep_condition(required=None, bounds=None):
    """Row filter of the cleaning step: required columns present, ranges inclusive."""
    required = required if required is not None else preset.REQUIRED_COLUMNS
    bounds = bounds if bounds is not None else preset.RANGE_BOUNDS
    cond = F.lit(True)
    for name in required:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if name != "customer_id":
            cond = cond & ~F.isnan(c.cast("double"))
    for name, (lo, hi) in bounds.items():
        cond = cond & F.coalesce(F.col(name).between(lo, hi), F.lit(False))
    return cond


def clean_snapshots(df: DataFrame, required=None, bounds=None) -> DataFrame:
    return df.filter(keep_condition(required, bounds))


def fill_window_nulls(df: DataFrame) -> DataFrame:
    cols = {}
    for name in preset.WINDOW_COLUMNS:
        c = F.col(name)
        cols[name] = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
    return df.withColumns(cols)


def build_features(raw: DataFrame) -> DataFrame:
    """The whole feature plan, lazily, with columns in feature-table order."""
    flat = flatten_payload(raw)
    derived = add_snapshot_features(flat)
    windowed = add_window_features(derived)
    cleaned = fill_window_nulls(clean_snapshots(windowed))
    return cleaned.select(*FEATURE_TABLE_COLUMNS)


def dataset_profile(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, positives and churn rate, in one aggregate (optionally grouped)."""
    label = F.col(preset.LABEL)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(label == 1, 1).otherwise(0)).cast("long").alias("positives"),
    ]
    grouped = features.groupBy(*(by or [])).agg(*aggs)
    return grouped.withColumn(
        "churn_rate", F.when(F.col("rows") > 0, F.col("positives") / F.col("rows").cast("double"))
    )


def churn_rate_by_segment(features: DataFrame) -> DataFrame:
    """Churn rate and mean risk score per (plan code, dormancy flag)."""
    return features.groupBy("plan_encoded", "is_dormant").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg(F.col(preset.LABEL).cast("double")).alias("churn_rate"),
        F.avg("risk_composite").alias("mean_risk_composite"),
    )


# The stored feature table is partitioned by a hash bucket of the customer, so
# an incremental refresh rewrites only the buckets of customers with new events.
CUSTOMER_BUCKETS = 64
BUCKET = "customer_bucket"


def customer_bucket(buckets: int = CUSTOMER_BUCKETS):
    return F.pmod(F.xxhash64(F.col("customer_id")), F.lit(buckets)).cast("int")


#: Name of the feature table in a workspace.
TABLE = "features"


def publish_features(features: DataFrame, workspace: Workspace, parts: list[int] | None = None) -> DataFrame:
    """Replace the published feature table (or only the customer buckets
    ``parts``) and log its profile, computed from the published files."""
    # Rebalance on the bucket so each task writes few bucket folders (AQE
    # splits large buckets), instead of every task writing every bucket.
    workspace.publish(TABLE, features.withColumn(BUCKET, customer_bucket()).hint("rebalance", BUCKET), BUCKET, parts)
    stored = published_features(workspace)
    prof = dataset_profile(stored).first()
    log.warning("feature table published: rows=%s churn_rate=%s", prof["rows"], prof["churn_rate"])
    return stored


def published_features(workspace: Workspace) -> DataFrame | None:
    """The feature table that later jobs read; None before the first build."""
    stored = workspace.table(TABLE, BUCKET)
    return None if stored is None else stored.select(*FEATURE_TABLE_COLUMNS)


def latest_snapshots(features: DataFrame, key: str = "customer_id", ts: str = "event_timestamp",
                     row_id: str = "event_id") -> DataFrame:
    """Each customer's latest feature row by (time, id), NULL times first.

    An aggregate (``max_by``) rather than a window: partial aggregation folds a
    hot customer's rows before the shuffle.
    """
    order = F.struct(F.coalesce(F.unix_micros(F.col(ts)), F.lit(-(2**63))).alias("t"), F.col(row_id).alias("i"))
    cols = [c for c in features.columns if c != key]
    latest = features.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return latest.select(key, "_r.*").select(*features.columns)


def churn_by_tenure_and_nps(derived: DataFrame) -> DataFrame:
    """Churn rate, mean engagement and snapshot count per tenure bucket and NPS group."""
    labelled = derived.filter(F.col(preset.LABEL).isNotNull())
    return labelled.groupBy("tenure_bucket", "nps_group").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg(F.col(preset.LABEL).cast("double")).alias("churn_rate"),
        F.avg("engagement_score").alias("mean_engagement_score"),
    )
