"""Runnable jobs over a data folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables
(``raw_events``, ``event_messages``, ``scoring_requests``, ``prediction_log``,
``eval_scores``, ``model_trees``, ``model_registry``) and returns a DataFrame.
Jobs that store results (feature table, registry, CSV, stream sinks) write
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide import preset
from ebbtide.functions import features as fx
from ebbtide.operators import drift, metrics, model_store, monitor, sampling, trees
from ebbtide.plans import features as fp
from ebbtide.operators import smote as smote_op
from ebbtide.plans import refresh, scoring, served, training
from ebbtide.sources import broker
from ebbtide.sources.published import Workspace
from ebbtide.streaming import ingest as stream_ingest_mod
from ebbtide.streaming import scoring as stream_scoring
from ebbtide.session import ensure_utc, shared_base, work_dir
from ebbtide.sources.tables import computed_once, read_if_exists, read_table, spread

log = logging.getLogger(__name__)

# Reference time of the nightly drift check and retraining report.
AS_OF = "2026-12-25 00:00:00"
# First day of the stored history; its first four weeks are the weekly baseline.
HISTORY_START = "2026-10-01 00:00:00"
# Model version trained and gated against production by the nightly job.
CHALLENGER_VERSION = "15"


# Tables whose rows carry JSON text parsed per row.
_TEXT_TABLES = {"raw_events", "event_messages", "scoring_requests"}


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    df = read_table(spark, data_dir, name)
    return spread(df) if name in _TEXT_TABLES else df


# ---------------------------------------------------------------- features

def flatten_payload(spark, data_dir):
    """Envelope columns and the 21 typed snapshot attributes of every raw event."""
    return fp.flatten_payload(_t(spark, data_dir, "raw_events"))


def payload_quality(spark, data_dir):
    """Missing, unreadable and unaccepted values per payload attribute and day."""
    return fp.payload_quality(_t(spark, data_dir, "raw_events"))


def _derived(spark, data_dir):
    return fp.add_snapshot_features(fp.flatten_payload(_t(spark, data_dir, "raw_events")))


def ratio_features(spark, data_dir):
    """Per-snapshot ratio features and 0/1 flags."""
    return _derived(spark, data_dir).select(
        "event_id", "charges_per_tenure", "total_vs_expected_ratio", "logins_per_feature", "calls_per_tenure",
        "is_dormant", "is_promoter", "is_detractor", "is_long_tenure")


def score_features(spark, data_dir):
    """Per-snapshot engagement, distress and risk scores, NPS group and tenure bucket."""
    return _derived(spark, data_dir).select(
        "event_id", "engagement_score", "support_distress_score", "risk_composite", "nps_group", "tenure_bucket")


def categorical_encodings(spark, data_dir):
    """Fixed integer codes of plan, contract type and payment method."""
    return _derived(spark, data_dir).select("event_id", "plan_encoded", "contract_encoded", "payment_encoded")


def rolling_window_features(spark, data_dir):
    """30-day rolling means of logins and support calls, previous charge and its change."""
    flat = fp.flatten_payload(_t(spark, data_dir, "raw_events"))
    return fp.add_window_features(flat).select(
        "event_id", "rolling_avg_logins_30d", "rolling_avg_support_calls", "prev_monthly_charges",
        "charges_change_pct")


def clean_snapshots(spark, data_dir):
    """Snapshots kept by the cleaning rules (required fields present, key values in range)."""
    flat = fp.flatten_payload(_t(spark, data_dir, "raw_events"))
    return fp.clean_snapshots(flat).select("event_id", "customer_id", "churned")


def feature_table(spark, data_dir) -> DataFrame:
    """The feature table, as a lazy plan over the raw table."""
    return fp.build_features(_t(spark, data_dir, "raw_events"))


def feature_build(spark, data_dir, workspace=None):
    """Build the feature table, replace the published one, report its profile."""
    return fp.publish_features(feature_table(spark, data_dir), workspace or Workspace.of(spark))


def dataset_profile(spark, data_dir):
    """Rows, positives and churn rate of the feature table."""
    return fp.dataset_profile(feature_table(spark, data_dir))


def churn_rate_by_segment(spark, data_dir):
    """Churn rate and mean risk score per plan code and dormancy flag."""
    return fp.churn_rate_by_segment(feature_table(spark, data_dir))


# ---------------------------------------------------------------- drift

def _sliced(spark, data_dir, as_of=AS_OF, features=None):
    feats = features if features is not None else feature_table(spark, data_dir)
    return drift.time_slices(feats, as_of)


def time_slices(spark, data_dir):
    """Feature rows tagged with the recent week and the 30-day baseline before it."""
    return _sliced(spark, data_dir).select("event_id", "slice")


def feature_histogram(spark, data_dir):
    """Ten equal-width bins per monitored column over the baseline slice."""
    return drift.feature_histogram(_sliced(spark, data_dir), materialize=True)


def psi_own_edges(spark, data_dir):
    """PSI per monitored column, each slice binned on its own range."""
    return drift.psi(_sliced(spark, data_dir), edges="own", materialize=True)


def psi_baseline_edges(spark, data_dir):
    """PSI per monitored column with bins fixed by the baseline slice."""
    return drift.psi(_sliced(spark, data_dir), edges="baseline", materialize=True)


def drift_check(spark, data_dir, as_of=AS_OF, threshold=preset.DRIFT_THRESHOLD, workspace=None):
    """Nightly drift check: build and publish the feature table first, then
    compare the recent week with the 30 days before it, column by column."""
    workspace = workspace or Workspace.of(spark)
    stored = feature_build(spark, data_dir, workspace)
    result = drift.drift_flags(drift.psi(drift.time_slices(stored, as_of), edges="own"), threshold)
    published = workspace.publish("drift_results", result)
    drifted = [r["feature"] for r in published.filter("drifted").select("feature").collect()]
    if drifted:
        log.warning("drift detected in: %s", ", ".join(drifted))
    return published


def drift_alerts(spark, data_dir, threshold=preset.DRIFT_THRESHOLD):
    """Monitored columns whose drift index is above the alert threshold."""
    return drift.drift_alerts(drift_check(spark, data_dir, threshold=threshold), threshold)


def drift_by_week(spark, data_dir, start=HISTORY_START):
    """Weekly drift of the monitored columns against the first four weeks."""
    return drift.drift_by_week(feature_table(spark, data_dir), start)


# ---------------------------------------------------------------- evaluation metrics

def roc_auc(spark, data_dir):
    """Exact ROC AUC per scored group of labelled snapshots."""
    return metrics.roc_auc(_t(spark, data_dir, "eval_scores"))


def approx_roc_auc(spark, data_dir):
    """ROC AUC per scored group from a bounded score histogram."""
    return metrics.approx_roc_auc(_t(spark, data_dir, "eval_scores"))


def average_precision(spark, data_dir):
    """Step-wise average precision per scored group."""
    return metrics.average_precision(_t(spark, data_dir, "eval_scores"))


def confusion_matrix(spark, data_dir):
    """Confusion counts per scored group at the decision threshold."""
    return metrics.confusion_matrix(_t(spark, data_dir, "eval_scores"))


def classification_report(spark, data_dir):
    """Precision, recall, F1 and support per scored group and class."""
    return metrics.classification_report(_t(spark, data_dir, "eval_scores"))


def cv_summary(spark, data_dir):
    """Mean and population std of per-fold AUC and F1 per model version."""
    return metrics.cv_summary(_t(spark, data_dir, "eval_scores"))


def model_evaluation(spark, data_dir):
    """Held-out test metrics per model version; logs each confusion matrix."""
    scores = _t(spark, data_dir, "eval_scores").filter(F.col("eval_set") == "holdout")
    for row in metrics.confusion_matrix(scores, ["model_version"]).collect():
        log.warning("confusion matrix %s: tn=%s fp=%s fn=%s tp=%s", row["model_version"], row["tn"], row["fp"],
                    row["fn"], row["tp"])
    return metrics.model_evaluation(scores)


def promotion_gate(spark, data_dir, challenger=CHALLENGER_VERSION, workspace=None):
    """Gate the challenger against production; on promote, publish the updated
    registry (challenger Production, former champion Archived), which scoring
    jobs of the workspace read from then on."""
    workspace = workspace or Workspace.of(spark)
    registry = model_registry(spark, data_dir, workspace)
    gate = workspace.publish("gate", metrics.promotion_gate(_t(spark, data_dir, "eval_scores"), registry, challenger))
    if gate.first()["decision"] == "promote_model":
        workspace.publish("model_registry", metrics.promoted_registry(registry, gate))
    return gate


# ---------------------------------------------------------------- serving monitor

def score_histogram(spark, data_dir):
    """Cumulative histogram of served churn probabilities."""
    return monitor.score_histogram(_t(spark, data_dir, "prediction_log"))


def latency_histogram(spark, data_dir):
    """Cumulative histogram of successful request latency."""
    return monitor.latency_histogram(_t(spark, data_dir, "prediction_log"))


def scoring_counters(spark, data_dir):
    """Serving counters and the sums behind the histograms."""
    return monitor.scoring_counters(_t(spark, data_dir, "prediction_log"))


def latency_quantiles(spark, data_dir):
    """Approximate daily p50/p95/p99 latency per endpoint."""
    return monitor.latency_quantiles(_t(spark, data_dir, "prediction_log"))


def risk_tier(spark, data_dir):
    """Decision flag and risk tier of every served probability."""
    return monitor.tiered_predictions(_t(spark, data_dir, "prediction_log"), _t(spark, data_dir, "model_registry"))


def risk_tier_counts(spark, data_dir):
    """Served predictions per model version and risk tier."""
    return monitor.risk_tier_counts(_t(spark, data_dir, "prediction_log"))


def served_outcomes(spark, data_dir):
    """Served predictions against each customer's next labelled snapshot, per
    model version and week."""
    return served.served_outcomes(_t(spark, data_dir, "prediction_log"), flatten_payload(spark, data_dir))


def weak_segments(spark, data_dir):
    """Ranking quality and missed churners for every customer group."""
    holdout = _t(spark, data_dir, "eval_scores").filter("eval_set = 'holdout'")
    return served.weak_segments(holdout, flatten_payload(spark, data_dir))


def serving_skew(spark, data_dir):
    """Features that requests were scored on against the customer's stored ones."""
    names = model_feature_names(_t(spark, data_dir, "model_registry"))
    # Behind the boundary the planner does not carry the whole validation along as a constraint.
    requests = computed_once(scoring.with_requests_checked(_t(spark, data_dir, "scoring_requests"))).filter("valid") \
        .select("customer_id", "received_at", scoring.serving_vector(names).alias("features"))
    stored = feature_table(spark, data_dir).select("customer_id", "event_timestamp", "event_id", sampling.feature_vector(names).alias("features"))
    return served.serving_skew(requests, stored, names)


# ---------------------------------------------------------------- model input and sampling

def model_registry(spark, data_dir, workspace=None) -> DataFrame:
    """The registry as the last promotion of the workspace left it."""
    published = workspace.table("model_registry") if workspace else None
    return _t(spark, data_dir, "model_registry") if published is None else published


def model_trees(spark, data_dir, workspace=None) -> DataFrame:
    """Node tables of all models, those trained in the workspace included."""
    published = workspace.table("model_trees") if workspace else None
    return _t(spark, data_dir, "model_trees") if published is None else published


def model_feature_names(registry: DataFrame) -> list[str]:
    """Feature order of the registered models (one tiny registry row)."""
    row = registry.orderBy("model_version").select("feature_names").first()
    return list(row["feature_names"]) if row else list(preset.FEATURES)


def production_version(registry: DataFrame) -> str | None:
    """The registered version whose stage is Production (latest if several)."""
    row = registry.filter(F.col("stage") == "Production").orderBy(F.col("registered_at").desc()).first()
    return row["model_version"] if row else None


def _matrix(spark, data_dir, features=None):
    names = model_feature_names(_t(spark, data_dir, "model_registry"))
    feats = features if features is not None else feature_table(spark, data_dir)
    return sampling.feature_matrix(feats, names)


def feature_matrix(spark, data_dir):
    """Model input rows: 32 features in model order (NULL as 0.0) and the label."""
    return _matrix(spark, data_dir)


def sample_rows(spark, data_dir, n=preset.SAMPLE_ROWS):
    """A seeded sample of n feature rows, the same on any layout."""
    return sampling.sample_rows(_matrix(spark, data_dir), n)


def _split(spark, data_dir):
    return sampling.stratified_split(_matrix(spark, data_dir))


def stratified_split(spark, data_dir):
    """Seeded stratified 60/20/20 split of feature rows."""
    return _split(spark, data_dir).select("event_id", "label", "split")


def split_profile(spark, data_dir):
    """Rows, positives and churn rate of each split and overall."""
    return sampling.split_profile(_split(spark, data_dir))


def stratified_folds(spark, data_dir):
    """Seeded stratified fold of every training row."""
    train = _split(spark, data_dir).filter(F.col("split") == "train")
    return sampling.stratified_folds(train).select("event_id", "label", "fold")


def standardize(spark, data_dir):
    """Feature rows scaled by the training split's mean and population std."""
    split = _split(spark, data_dir)
    width = len(model_feature_names(_t(spark, data_dir, "model_registry")))
    means, stds = sampling.column_moments(split.filter(F.col("split") == "train"), width)
    return sampling.apply_scaling(split, means, stds).select("event_id", "split", "scaled")


# ---------------------------------------------------------------- tree models

def _ensembles(spark, data_dir, versions=None):
    return trees.load_ensembles(_t(spark, data_dir, "model_trees"), _t(spark, data_dir, "model_registry"), versions)


def score_snapshots(spark, data_dir):
    """Margin and probability of every feature row under every stored model version."""
    return trees.score_versions(_matrix(spark, data_dir), _ensembles(spark, data_dir))


def _production(spark, data_dir, workspace=None):
    registry = model_registry(spark, data_dir, workspace)
    version = production_version(registry)
    return trees.load_ensembles(model_trees(spark, data_dir, workspace), registry, [version])[version]


def tree_attributions(spark, data_dir):
    """Exact path-dependent Shapley attributions of the production model per feature row."""
    return trees.explain(_matrix(spark, data_dir), _production(spark, data_dir))


def top_risk_factors(spark, data_dir):
    """The five features moving each row's score most, as the scoring response shows them."""
    ens = _production(spark, data_dir)
    m = _matrix(spark, data_dir)
    explained = trees.explain(m, ens, keep=["event_id", "features"])
    return explained.select("event_id", trees.top_factors("contributions", "features", ens.feature_names,
                                                          preset.TOP_FACTORS).alias("top_risk_factors"))


def global_importance(spark, data_dir):
    """Mean absolute attribution per model feature over all feature rows."""
    ens = _production(spark, data_dir)
    return trees.global_importance(trees.explain(_matrix(spark, data_dir), ens), ens.feature_names)


def top_features(spark, data_dir, k=10):
    """The ten most important features by mean absolute attribution."""
    return trees.ranked_importance(global_importance(spark, data_dir), k)


def export_importance(importance: DataFrame, path: str) -> DataFrame:
    """Write one CSV file (header feature,mean_abs_shap) in rank order."""
    ranked = trees.ranked_importance(importance)
    ranked.orderBy("rank").select("feature", "mean_abs_shap").coalesce(1).write.mode("errorifexists") \
        .option("header", True).csv(path)
    return ranked


def importance_export(spark, data_dir):
    """Write the ranked feature importance as one CSV file with a header."""
    return export_importance(global_importance(spark, data_dir), work_dir(spark, "feature_importance"))


def explanation_report(spark, data_dir, n=preset.SAMPLE_ROWS, k=10):
    """Explain a seeded sample of the validation split with the production
    model, store the full importance CSV and report the top k features."""
    ens = _production(spark, data_dir)
    validation = _split(spark, data_dir).filter(F.col("split") == "validation")
    sample = sampling.sample_rows(validation, n)
    importance = trees.global_importance(trees.explain(sample, ens), ens.feature_names)
    ranked = export_importance(importance, work_dir(spark, "feature_importance"))
    top = ranked.filter(F.col("rank") <= k)
    log.warning("top features: %s", ", ".join(r["feature"] for r in top.orderBy("rank").collect()))
    return top


# ---------------------------------------------------------------- ingestion

def decode_events(spark, data_dir):
    """Every distinct broker record decoded to an envelope or rejected with a reason."""
    return broker.decode_events(_t(spark, data_dir, "event_messages")).select(
        "log_partition", "log_offset", "event_id", "customer_id", "event_type", "event_time", "reject_reason")


def conflicting_event_ids(spark, data_dir):
    """Event ids delivered more than once with differing content."""
    return broker.conflicting_event_ids(_t(spark, data_dir, "raw_events"),
                                        broker.decode_events(_t(spark, data_dir, "event_messages")))


def _raw_rows(df: DataFrame) -> DataFrame:
    return df.select(*broker.RAW_COLUMNS)


def append_messages(spark, data_dir, table_path: str, quarantine_path: str) -> DataFrame:
    """Append the whole message log as one batch to the raw table made of the
    stored ``raw_events`` plus the appended rows at ``table_path``."""
    stored = _t(spark, data_dir, "raw_events")
    decoded = broker.decode_events(_t(spark, data_dir, "event_messages"))
    broker.append_batch(decoded, stored.select("event_id"), table_path, quarantine_path)
    return broker.appended_events(spark.read.parquet(table_path))


def ingest_batch_append(spark, data_dir):
    """Append the message log to the raw table as one batch (idempotent: a
    replay of the batch adds nothing). Returns the whole raw table after it."""
    table, quarantine = work_dir(spark, "raw_events_appended"), work_dir(spark, "quarantine")
    added = append_messages(spark, data_dir, table, quarantine)
    return _raw_rows(_t(spark, data_dir, "raw_events")).unionByName(_raw_rows(added))


def stream_ingest(spark, data_dir):
    """Ingest the message log as a stream into the raw table, stop, restart
    from the checkpoint, and return the rows the job added."""
    table, checkpoint, quarantine = (work_dir(spark, "raw_events_stream"), work_dir(spark, "ingest_checkpoint"),
                                     work_dir(spark, "quarantine"))
    stored_ids = _t(spark, data_dir, "raw_events").select("event_id")
    for _ in range(2):
        stream = stream_ingest_mod.table_stream(spark, data_dir, "event_messages")
        q = stream_ingest_mod.start_ingest(stream, table, checkpoint, quarantine, stored_ids)
        q.awaitTermination()
    written = read_if_exists(spark, table)
    if written is None:
        return spark.createDataFrame([], _raw_rows(_t(spark, data_dir, "raw_events")).schema)
    return _raw_rows(broker.appended_events(written))


def stream_dedup(spark, data_dir):
    """First delivery and delivery count per event id over the log as a stream."""
    ensure_utc(spark)
    checkpoint = work_dir(spark, "dedup_checkpoint")
    stream = stream_ingest_mod.table_stream(spark, data_dir, "event_messages")
    stream_ingest_mod.start_dedup(stream, checkpoint).awaitTermination()
    return stream_ingest_mod.dedup_result(spark, checkpoint)


def feature_refresh_incremental(spark, data_dir, workspace=None):
    """Build and publish the feature table, append the message log to the raw
    table, then refresh only the customers with new events."""
    workspace = workspace or Workspace.of(spark)
    feature_build(spark, data_dir, workspace)
    appended, quarantine = work_dir(spark, "raw_events_appended"), work_dir(spark, "quarantine")
    added = append_messages(spark, data_dir, appended, quarantine)
    stored_raw = _t(spark, data_dir, "raw_events").select(*fp.ENVELOPE, "payload")
    raw_all = stored_raw.unionByName(added.select(*fp.ENVELOPE, "payload"))
    return refresh.refresh_feature_table(raw_all, added, workspace)


# ---------------------------------------------------------------- scoring requests

def validate_requests(spark, data_dir):
    """Every failing field of every scoring request."""
    return scoring.validate_requests(_t(spark, data_dir, "scoring_requests"))


def request_defaults(spark, data_dir):
    """The 18 numeric request fields with serving defaults for absent optional ones."""
    return scoring.request_defaults(_t(spark, data_dir, "scoring_requests"))


def serving_features(spark, data_dir):
    """The 32-feature model vector of each valid scoring request."""
    names = model_feature_names(_t(spark, data_dir, "model_registry"))
    return scoring.serving_features(_t(spark, data_dir, "scoring_requests"), names)


def production_model(spark, data_dir, workspace=None):
    """Load the production model once, with the threshold its registry entry
    gives; fall back to the newest local copy, labelled 'local'. A copy is
    written whenever the version or its threshold is not the one copied last."""
    workspace = workspace or Workspace.of(spark)
    copies = os.path.join(workspace.folder, "models", "local")
    newest = model_store.newest_copy(spark, copies)
    ens, label = model_store.load_with_fallback(spark, lambda: _production(spark, data_dir, workspace),
                                                newest["folder"] if newest else copies)
    if label != model_store.LOCAL_LABEL and (
            newest is None or (newest["model_version"], newest["decision_threshold"]) != (ens.version, ens.decision_threshold)):
        model_store.save_model(model_trees(spark, data_dir, workspace).filter(F.col("model_version") == ens.version),
                               model_registry(spark, data_dir, workspace).filter(F.col("model_version") == ens.version),
                               os.path.join(copies, uuid.uuid4().hex[:12]), ens.version)
    return ens, label


def _decision_threshold(ens):
    return preset.DECISION_THRESHOLD if ens.decision_threshold is None else ens.decision_threshold


def batch_score(spark, data_dir, workspace=None):
    """One prediction (with top risk factors) or one error per scoring request."""
    ens, label = production_model(spark, data_dir, workspace)
    return scoring.batch_score(_t(spark, data_dir, "scoring_requests"), ens, label, _decision_threshold(ens))


def publish_predictions(spark, data_dir, topic_path=None):
    """Publish scored requests as (key, value) JSON messages to a folder (a
    Kafka topic takes the same messages through ``connectors.write_kafka``)."""
    messages = scoring.prediction_messages(batch_score(spark, data_dir))
    path = topic_path or work_dir(spark, "predictions_topic")
    messages.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def model_roundtrip(spark, data_dir):
    """Save the production model with its feature names and version label,
    load it back (primary, then the fallback copy), and compare the scores of
    every feature row."""
    registry = _t(spark, data_dir, "model_registry")
    version = production_version(registry)
    path = work_dir(spark, "model_copy")
    model_store.save_model(_t(spark, data_dir, "model_trees").filter(F.col("model_version") == version),
                           registry.filter(F.col("model_version") == version), path, version)
    original = _production(spark, data_dir)
    reloaded, label = model_store.load_with_fallback(spark, lambda: model_store.load_model(spark, path), path)
    fallback, fb_label = model_store.load_with_fallback(
        spark, lambda: (_ for _ in ()).throw(RuntimeError("registry unavailable")), path)
    m = _matrix(spark, data_dir)
    both = trees.score_versions(m, {"original": original, "reloaded": reloaded, "fallback": fallback})
    diffs = both.groupBy("event_id").agg((F.max("margin") - F.min("margin")).alias("d"))
    stats = diffs.agg(F.count(F.lit(1)).alias("rows_scored"), F.max("d").alias("max_margin_diff"))
    return stats.select(
        F.lit(version).alias("model_version"), F.lit(label).alias("loaded_label"),
        F.lit(fb_label).alias("fallback_label"), F.lit(len(reloaded.roots)).alias("trees"),
        F.lit(len(reloaded.feature_names)).alias("features"), "rows_scored",
        F.coalesce(F.col("max_margin_diff"), F.lit(0.0)).alias("max_margin_diff"))


def stream_score(spark, data_dir, workspace=None):
    """Score the request table read as a stream, keep running counters, and
    return every prediction written."""
    ens, label = production_model(spark, data_dir, workspace)
    thr = _decision_threshold(ens)
    sink, ckpt = work_dir(spark, "prediction_stream"), work_dir(spark, "prediction_checkpoint")
    mon = work_dir(spark, "prediction_counters")
    stream = stream_ingest_mod.table_stream(spark, data_dir, "scoring_requests")
    predictions = scoring.batch_score(stream, ens, label, thr)
    stream_scoring.start_prediction_sink(predictions, sink, mon, ckpt).awaitTermination()
    counters = stream_scoring.running_counters(spark, mon).collect()
    log.warning("serving counters: %s", {r["le"]: r["count"] for r in counters})
    return spark.read.parquet(sink).select(*scoring.PREDICTION_COLUMNS)


def stream_monitor(spark, data_dir):
    """Running serving counters and histogram over the prediction log as a stream."""
    ensure_utc(spark)
    sink, ckpt = work_dir(spark, "serving_monitor"), work_dir(spark, "serving_monitor_checkpoint")
    stream = stream_ingest_mod.table_stream(spark, data_dir, "prediction_log")
    stream_scoring.start_monitor(stream, sink, ckpt).awaitTermination()
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- training

class _Inputs(NamedTuple):
    """What all training jobs start from. ``run`` keeps every finished stage."""

    run: Workspace
    names: list[str]
    split: DataFrame
    train: DataFrame
    validation: DataFrame
    oversampled: DataFrame


def _training_inputs(spark, data_dir, features=None) -> _Inputs:
    """The stored split and oversampled training rows.

    Stages of a training run are kept under a name made of the raw table's
    content and the search settings, so a job that was stopped, or another job
    on the same data, goes on from the last finished stage.
    """
    raw = read_table(spark, data_dir, "raw_events")
    names = model_feature_names(_t(spark, data_dir, "model_registry"))
    content = raw.agg(F.count("*"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    key = hashlib.sha256(repr((*content, names, preset.SEARCH_SPACE, preset.SEARCH_TRIALS, preset.SEED)).encode()).hexdigest()[:16]
    run = Workspace(spark, os.path.join(shared_base(spark), f"training-{key}"))
    split = run.once("split", lambda: sampling.stratified_split(
        sampling.feature_matrix(feature_table(spark, data_dir) if features is None else features, names)))
    train = split.filter(F.col("split") == "train")
    over = run.once("oversampled", lambda: smote_op.smote(train)).withColumnRenamed("row_id", "event_id")
    return _Inputs(run, names, split, train, split.filter(F.col("split") == "validation"), over)


def smote(spark, data_dir):
    """Training rows balanced with synthetic minority rows between exact nearest neighbours."""
    split = _split(spark, data_dir)
    return smote_op.smote(split.filter(F.col("split") == "train"))


def smote_lsh(spark, data_dir):
    """SMOTE with approximate neighbours (bounded candidates per row)."""
    split = _split(spark, data_dir)
    return smote_op.smote(split.filter(F.col("split") == "train"), exact=False)


def logistic_baseline(spark, data_dir):
    """Validation AUC of L2 logistic regression on standardised oversampled rows."""
    data = _training_inputs(spark, data_dir)
    auc = training.logistic_baseline(data.oversampled, data.validation, *sampling.column_moments(data.train, len(data.names)))
    return spark.createDataFrame([("logistic_regression", auc)], "model string, val_auc double")


def forest_baseline(spark, data_dir):
    """Validation AUC of a 200-tree random forest on oversampled rows."""
    data = _training_inputs(spark, data_dir)
    auc = training.forest_baseline(data.oversampled, data.validation)
    return spark.createDataFrame([("random_forest", auc)], "model string, val_auc double")


def _search(data: _Inputs) -> DataFrame:
    return data.run.once("trials", lambda: training.param_search(data.oversampled, data.validation, data.names, preset.SEARCH_TRIALS))


def param_search(spark, data_dir):
    """Seeded boosted-tree search: one row per trial with its validation AUC."""
    return _search(_training_inputs(spark, data_dir))


def best_trial(spark, data_dir):
    """The search trial with the highest validation AUC."""
    return param_search(spark, data_dir).filter(F.col("is_best"))


# Parameters used when no search result is given.
DEFAULT_PARAMS = {"n_estimators": 300, "max_depth": 5, "learning_rate": 0.1, "subsample": 0.8,
                  "colsample_bytree": 0.8, "min_child_weight": 3.0, "gamma": 0.1, "reg_alpha": 1e-3,
                  "reg_lambda": 1.0}


def boosted_trees(spark, data_dir, params=None):
    """Fit with the given parameters (default: the middle of the search space)
    and keep the model's node table and feature names."""
    data = _training_inputs(spark, data_dir)
    res = training.boosted_trees(data.oversampled, data.validation, params or DEFAULT_PARAMS, data.names)
    model_store.save_model(res["nodes"], _registry_row(spark, "candidate", data.names), work_dir(spark, "boosted_trees"), "candidate")
    return spark.createDataFrame([(res["rounds"], res["val_auc"], res["val_logloss"])],
                                 "rounds int, val_auc double, val_logloss double")


def _cross_validated(data: _Inputs) -> DataFrame:
    folds = sampling.stratified_folds(data.train).select("event_id", "features", "label", "fold")
    return data.run.once("cv_folds", lambda: training.cross_validate(
        data.run.once("folds", lambda: folds), training.best_params(_search(data)), data.names))


def cross_validate(spark, data_dir):
    """Per-fold AUC and F1 of the best trial's parameters, oversampling inside each fold."""
    return _cross_validated(_training_inputs(spark, data_dir))


def _registry_row(spark, version: str, names: list[str], params: str = "{}") -> DataFrame:
    row = (version, "None", 0.0, preset.DECISION_THRESHOLD, names, params, None)
    return spark.createDataFrame([row], "model_version string, stage string, base_score double, decision_threshold double, "
                                        "feature_names array<string>, params string, artifact_uri string"
                                 ).withColumn("registered_at", F.current_timestamp())


def training_run(spark, data_dir, features=None):
    """The whole training job; returns one row of test metrics. Each stage is
    kept when it is finished, and a run that was stopped continues after it."""
    data = _training_inputs(spark, data_dir, features)
    run, names = data.run, data.names
    label = _next_version(_t(spark, data_dir, "model_registry"))
    means, stds = sampling.column_moments(data.train, len(names))
    baselines = run.once("baselines", lambda: spark.createDataFrame([
        ("logistic_regression", training.logistic_baseline(data.oversampled, data.validation, means, stds)),
        ("random_forest", training.forest_baseline(data.oversampled, data.validation))], "model string, val_auc double"))
    params = training.best_params(_search(data))
    cv = run.once("cv_summary", lambda: _cross_validated(data).agg(
        F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"), F.avg("f1").alias("mean_f1"), F.stddev_pop("f1").alias("std_f1")))
    nodes = run.once("model_nodes", lambda: training.boosted_trees(data.oversampled, data.validation, params, names, label)["nodes"])
    meta = run.once("model_meta", lambda: _registry_row(spark, label, names, json.dumps(params)))
    ens = trees.load_ensembles(nodes, meta)[label]
    test = data.split.filter(F.col("split") == "test")
    result = run.once("test_metrics", lambda: metrics.model_evaluation(training.score_with(ens, test).select(
        F.lit(label).alias("model_version"), "score", F.col("label").cast("int").alias("churned"))))
    importance = run.once("importance", lambda: trees.global_importance(trees.explain(sampling.sample_rows(data.validation), ens), names))
    export_importance(importance, work_dir(spark, "feature_importance"))
    run.once("input_example", lambda: sampling.sample_rows(data.split, 5))
    log.warning("trained %s: baselines %s, cross-validation %s", label, baselines.collect(), cv.first())
    return result


def _promote(spark, data_dir, workspace: Workspace, run: Workspace) -> None:
    """Make the model of a training run the production model of the workspace:
    its trees are published before the registry names it."""
    registry = model_registry(spark, data_dir, workspace)
    meta, nodes = run.table("model_meta").select(*registry.columns), model_trees(spark, data_dir, workspace)
    workspace.publish("model_trees", nodes.unionByName(run.table("model_nodes").select(*nodes.columns)))
    gate = spark.createDataFrame([(meta.first()["model_version"], production_version(registry), "promote_model")],
                                 "challenger_version string, champion_version string, decision string")
    workspace.publish("model_registry", metrics.promoted_registry(registry.unionByName(meta), gate))


def _next_version(registry: DataFrame) -> str:
    versions = [r[0] for r in registry.select("model_version").collect()]
    numbers = [int(v) for v in versions if str(v).isdigit()]
    return str(max(numbers) + 1) if numbers else "1"


def retraining_report(spark, data_dir, as_of=AS_OF, threshold=preset.DRIFT_THRESHOLD, workspace=None):
    """Nightly report: features first, then drift and training; the new
    model and the production model are compared on the same test rows."""
    workspace = workspace or Workspace.of(spark)
    checked = drift_check(spark, data_dir, as_of, threshold, workspace)
    stored = fp.published_features(workspace)
    new_auc = training_run(spark, data_dir, stored).first()["test_auc_roc"]
    data = _training_inputs(spark, data_dir, stored)
    prod_auc = training.exact_auc(training.score_with(_production(spark, data_dir, workspace), data.split.filter(F.col("split") == "test")))
    promote = new_auc is not None and new_auc >= (prod_auc or 0.0) + preset.PROMOTION_MIN_GAIN
    decision = "promote_model" if promote else "skip_promotion"
    report = workspace.publish("retraining_report", checked.select(
        "feature", "psi", "drifted", F.lit(new_auc).alias("new_auc"), F.lit(prod_auc).alias("prod_auc"), F.lit(decision).alias("decision"),
        F.lit(as_of[:10]).cast("date").alias("report_date")))
    if promote:
        _promote(spark, data_dir, workspace, data.run)
    log.warning("retraining report: new_auc=%s prod_auc=%s decision=%s", new_auc, prod_auc, decision)
    return report


# ---------------------------------------------------------------- further reports

def churn_by_tenure_and_nps(spark, data_dir):
    """Churn rate and engagement per tenure bucket and NPS group of labelled snapshots."""
    return fp.churn_by_tenure_and_nps(_derived(spark, data_dir))


def customer_risk_scores(spark, data_dir):
    """Score every customer's latest snapshot with the production model:
    probability, decision, tier and top risk factors, one row per customer."""
    ens, label = production_model(spark, data_dir)
    thr = _decision_threshold(ens)
    latest = fp.latest_snapshots(feature_table(spark, data_dir))
    m = sampling.feature_matrix(latest, ens.feature_names).join(latest.select("event_id", "customer_id",
                                                                              "event_timestamp"), "event_id")
    scored = scoring.score_and_explain(m, ens)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return scored.select(
        "customer_id", "event_id", "event_timestamp", F.round(p, 4).alias("churn_probability"),
        (p >= F.lit(thr)).alias("churn_prediction"), fx.risk_tier(p).alias("risk_tier"),
        trees.top_factors("contributions", "features", ens.feature_names, preset.TOP_FACTORS).alias("top_risk_factors"),
        F.lit(label).alias("model_version"))


def revenue_at_risk(spark, data_dir, workspace=None):
    """Daily run: take in new events, publish the refreshed feature table, and
    report the monthly charges at risk per plan and contract from it."""
    workspace = workspace or Workspace.of(spark)
    feature_refresh_incremental(spark, data_dir, workspace)
    ens, _ = production_model(spark, data_dir, workspace)
    latest = fp.latest_snapshots(fp.published_features(workspace))
    rows = latest.select("plan_encoded", "contract_encoded", "monthly_charges", sampling.feature_vector(ens.feature_names).alias("features"))
    p = trees.probability(F.col("margins")[0])
    return trees.with_margins(rows, {ens.version: ens}).withColumn("p", p).groupBy("plan_encoded", "contract_encoded").agg(
        F.count("*").alias("customers"), F.sum("monthly_charges").alias("monthly_charges"),
        F.sum(F.col("p") * F.col("monthly_charges")).alias("revenue_at_risk"), F.avg("p").alias("mean_probability"))


def model_rollout(spark, data_dir, workspace=None):
    """Put the promotion decision into effect and count how the risk tiers of
    all valid requests change with the version then in production."""
    workspace = workspace or Workspace.of(spark)
    before = production_version(model_registry(spark, data_dir, workspace))
    promotion_gate(spark, data_dir, workspace=workspace)
    current, _ = production_model(spark, data_dir, workspace)
    models = {current.version: current}
    if before is not None and before != current.version:
        models |= trees.load_ensembles(model_trees(spark, data_dir, workspace), model_registry(spark, data_dir, workspace), [before])
    rows = trees.with_margins(scoring.serving_features(_t(spark, data_dir, "scoring_requests"), current.feature_names), models)
    order = sorted(models)
    new = trees.probability(F.col("margins")[order.index(current.version)])
    old = F.lit(None).cast("double") if before is None else trees.probability(F.col("margins")[order.index(before)])
    return (rows.select(old.alias("old"), new.alias("new"))
            .groupBy(fx.risk_tier("old").alias("previous_tier"), fx.risk_tier("new").alias("current_tier"))
            .agg(F.count("*").alias("requests"), F.avg(F.col("new") - F.col("old")).alias("mean_change"))
            .select("previous_tier", "current_tier", F.lit(before).cast("string").alias("previous_version"),
                    F.lit(current.version).alias("current_version"), "requests", "mean_change"))
