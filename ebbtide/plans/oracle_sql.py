"""Reference SQL (DuckDB dialect) stating what the feature and drift jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


FLAT_SNAPSHOTS_SQL = _read("flat_snapshots")
_BASE = f"WITH flat AS ({FLAT_SNAPSHOTS_SQL}), derived AS ({_read('derived_snapshots')})"
_FEATURES = f"{_BASE}, ftab AS ({_read('feature_table')})"

FEATURE_TABLE_SQL = f"{_FEATURES} SELECT * FROM ftab"
RATIO_FEATURES_SQL = (f"{_BASE} SELECT event_id, charges_per_tenure, total_vs_expected_ratio, logins_per_feature, "
                      "calls_per_tenure, is_dormant, is_promoter, is_detractor, is_long_tenure FROM derived")
SCORE_FEATURES_SQL = (f"{_BASE} SELECT event_id, engagement_score, support_distress_score, risk_composite, "
                      "CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score >= 7 THEN 'passive' ELSE 'detractor' END AS nps_group, "
                      "CASE WHEN tenure_months < 6 THEN 'new' WHEN tenure_months < 12 THEN 'growing' "
                      "WHEN tenure_months < 24 THEN 'established' ELSE 'loyal' END AS tenure_bucket FROM derived")
CATEGORICAL_ENCODINGS_SQL = f"{_BASE} SELECT event_id, plan_encoded, contract_encoded, payment_encoded FROM derived"
ROLLING_WINDOW_FEATURES_SQL = (
    f"{_BASE}, w AS (SELECT event_id, monthly_charges, "
    "avg(num_logins_last_30d) OVER w30 AS rolling_avg_logins_30d, "
    "avg(num_support_calls_3m) OVER w30 AS rolling_avg_support_calls, "
    "lag(monthly_charges) OVER (PARTITION BY customer_id ORDER BY event_timestamp ASC NULLS FIRST, event_id) "
    "AS prev_monthly_charges FROM derived "
    "WINDOW w30 AS (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)) "
    "SELECT event_id, rolling_avg_logins_30d, rolling_avg_support_calls, prev_monthly_charges, "
    "(monthly_charges - prev_monthly_charges) / nullif(prev_monthly_charges + 1.0, 0) AS charges_change_pct FROM w")
CLEAN_SNAPSHOTS_SQL = (
    f"{_BASE} SELECT event_id, customer_id, churned FROM flat WHERE customer_id IS NOT NULL AND churned IS NOT NULL "
    "AND tenure_months IS NOT NULL AND monthly_charges IS NOT NULL AND NOT isnan(monthly_charges) "
    "AND monthly_charges BETWEEN 5 AND 500 AND tenure_months BETWEEN 0 AND 120 "
    "AND num_support_calls_3m BETWEEN 0 AND 50")
DATASET_PROFILE_SQL = (f"{_FEATURES} SELECT count(*)::BIGINT AS rows, count_if(churned = 1)::BIGINT AS positives, "
                       "CASE WHEN count(*) > 0 THEN count_if(churned = 1) / count(*)::DOUBLE END AS churn_rate FROM ftab")
CHURN_RATE_BY_SEGMENT_SQL = (f"{_FEATURES} SELECT plan_encoded, is_dormant, count(*)::BIGINT AS snapshots, "
                             "avg(churned::DOUBLE) AS churn_rate, avg(risk_composite) AS mean_risk_composite "
                             "FROM ftab GROUP BY plan_encoded, is_dormant")
TIME_SLICES_SQL = (
    f"{_FEATURES} SELECT event_id, 'recent' AS slice FROM ftab "
    "WHERE event_timestamp >= TIMESTAMPTZ '2026-12-25 00:00:00+00' - INTERVAL 7 DAY "
    "UNION ALL SELECT event_id, 'baseline' AS slice FROM ftab "
    "WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-12-25 00:00:00+00' - INTERVAL 37 DAY "
    "AND TIMESTAMPTZ '2026-12-25 00:00:00+00' - INTERVAL 7 DAY")
_MATRIX_FEATURES = "[" + ", ".join(
    f"coalesce(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END, 0.0)" for c in (
        "tenure_months", "monthly_charges", "total_charges", "avg_monthly_usage_gb", "num_logins_last_30d",
        "num_features_used", "last_login_days_ago", "num_support_calls_3m", "num_complaints_6m",
        "avg_support_resolution_hours", "num_late_payments", "nps_score", "email_open_rate", "referrals_made",
        "plan_encoded", "contract_encoded", "payment_encoded", "charges_per_tenure", "total_vs_expected_ratio",
        "logins_per_feature", "is_dormant", "engagement_score", "support_distress_score", "calls_per_tenure",
        "is_promoter", "is_detractor", "is_long_tenure", "risk_composite", "rolling_avg_logins_30d",
        "rolling_avg_support_calls", "prev_monthly_charges", "charges_change_pct")
) + "] AS features"
FEATURE_MATRIX_SQL = f"{_FEATURES} SELECT event_id, {_MATRIX_FEATURES}, churned::DOUBLE AS label FROM ftab"

_SLICED = (
    "sliced AS (SELECT 'recent' AS slice, * FROM ftab "
    "WHERE event_timestamp >= TIMESTAMPTZ '2026-12-25 00:00:00+00' - INTERVAL 7 DAY "
    "UNION ALL SELECT 'baseline' AS slice, * FROM ftab "
    "WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-12-25 00:00:00+00' - INTERVAL 37 DAY "
    "AND TIMESTAMPTZ '2026-12-25 00:00:00+00' - INTERVAL 7 DAY)"
)
_OWN_EDGES = "edge_src AS (SELECT * FROM (VALUES ('baseline', 'baseline'), ('recent', 'recent')) t(edge_slice, binned))"
_BASE_EDGES = "edge_src AS (SELECT * FROM (VALUES ('baseline', 'baseline'), ('baseline', 'recent')) t(edge_slice, binned))"
_SHARES = _read("drift_shares")
_PSI = (
    " SELECT f.feature, CASE WHEN (SELECT count(*) FROM sliced WHERE slice = 'baseline') > 0"
    " AND (SELECT count(*) FROM sliced WHERE slice = 'recent') > 0 THEN round(({sum_expr}), 4) END AS psi"
    " FROM (SELECT DISTINCT feature FROM long) f"
)
_PSI_SUM = (
    "SELECT coalesce(sum((coalesce(a.share, 0) + CASE WHEN coalesce(a.share, 0) = 0 THEN 0.0001 ELSE 0 END"
    " - (coalesce(e.share, 0) + CASE WHEN coalesce(e.share, 0) = 0 THEN 0.0001 ELSE 0 END))"
    " * ln((coalesce(a.share, 0) + CASE WHEN coalesce(a.share, 0) = 0 THEN 0.0001 ELSE 0 END)"
    " / (coalesce(e.share, 0) + CASE WHEN coalesce(e.share, 0) = 0 THEN 0.0001 ELSE 0 END))), {empty})"
    " FROM (SELECT * FROM shares WHERE slice = 'baseline' AND feature = f.feature) e"
    " FULL JOIN (SELECT * FROM shares WHERE slice = 'recent' AND feature = f.feature) a ON a.bin = e.bin"
)
FEATURE_HISTOGRAM_SQL = (f"{_FEATURES}, {_SLICED}, {_OWN_EDGES}, {_SHARES} "
                         "SELECT feature, bin::INTEGER AS bin, bin_low, bin_high, share FROM shares WHERE slice = 'baseline'")
PSI_OWN_EDGES_SQL = (f"{_FEATURES}, {_SLICED}, {_OWN_EDGES}, {_SHARES}"
                     + _PSI.format(sum_expr=_PSI_SUM.format(empty="0.0")))
PSI_BASELINE_EDGES_SQL = (f"{_FEATURES}, {_SLICED}, {_BASE_EDGES}, {_SHARES}"
                          + _PSI.format(sum_expr=_PSI_SUM.format(empty="NULL")))
WEAK_SEGMENTS_SQL = f"WITH flat AS ({FLAT_SNAPSHOTS_SQL}), {_read('weak_segments')}"
PAYLOAD_QUALITY_SQL = _read("payload_quality")
SERVED_OUTCOMES_SQL = f"WITH flat AS ({FLAT_SNAPSHOTS_SQL}), {_read('served_outcomes')}"

# h(event_id): the first 8 hex digits of md5('42:' || event_id) as an integer.
_MATRIX = (f"{_FEATURES} SELECT event_id, {_MATRIX_FEATURES}, churned::DOUBLE AS label, "
           "('0x' || substr(md5('42:' || event_id), 1, 8))::BIGINT AS h FROM ftab")
SAMPLE_ROWS_SQL = f"SELECT event_id, features, label FROM ({_MATRIX}) ORDER BY h, event_id LIMIT 500"
_SPLIT = (
    f"SELECT event_id, label, h, CASE WHEN rk < ceil(0.2 * n) THEN 'test' "
    "WHEN rk < ceil(0.2 * n) + ceil(0.25 * (n - ceil(0.2 * n))) THEN 'validation' ELSE 'train' END AS split "
    f"FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, event_id) - 1 AS rk, "
    f"count(*) OVER (PARTITION BY label) AS n FROM ({_MATRIX}))"
)
STRATIFIED_SPLIT_SQL = f"SELECT event_id, label, split FROM ({_SPLIT})"
SPLIT_PROFILE_SQL = (
    f"WITH s AS ({_SPLIT}), p AS (SELECT split, count(*)::BIGINT AS rows, count_if(label = 1)::BIGINT AS positives "
    "FROM s GROUP BY split UNION ALL SELECT 'all', count(*)::BIGINT, count_if(label = 1)::BIGINT FROM s) "
    "SELECT split, rows, positives, CASE WHEN rows > 0 THEN positives / rows::DOUBLE END AS churn_rate FROM p"
)
STRATIFIED_FOLDS_SQL = (
    f"SELECT event_id, label, ((row_number() OVER (PARTITION BY label ORDER BY h, event_id) - 1) % 5)::INTEGER "
    f"AS fold FROM ({_SPLIT}) WHERE split = 'train'"
)
