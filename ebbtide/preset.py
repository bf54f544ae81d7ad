"""Churn preset: every constant of the customer-retention domain in one place.

Operators elsewhere take column names and thresholds as arguments; this module
supplies the values the churn jobs use by default.
"""

from __future__ import annotations

# Snapshot attributes carried in each event payload, by JSON value type.
TEXT_ATTRIBUTES = ["age_group", "region", "plan", "contract_type", "payment_method"]
INT_ATTRIBUTES = [
    "tenure_months", "num_logins_last_30d", "num_features_used", "last_login_days_ago",
    "num_support_calls_3m", "num_complaints_6m", "num_late_payments", "billing_issues_flag",
    "nps_score", "referrals_made", "churned",
]
DOUBLE_ATTRIBUTES = [
    "monthly_charges", "total_charges", "avg_monthly_usage_gb",
    "avg_support_resolution_hours", "email_open_rate",
]

# Column order of the flattened snapshot (after the envelope columns).
FLAT_ATTRIBUTE_ORDER = [
    "age_group", "region", "plan", "contract_type", "payment_method",
    "tenure_months", "monthly_charges", "total_charges", "avg_monthly_usage_gb",
    "num_logins_last_30d", "num_features_used", "last_login_days_ago",
    "num_support_calls_3m", "num_complaints_6m", "avg_support_resolution_hours",
    "num_late_payments", "billing_issues_flag", "nps_score", "email_open_rate",
    "referrals_made", "churned",
]

# The 32 model features, in model order.
FEATURES = [
    "tenure_months", "monthly_charges", "total_charges", "avg_monthly_usage_gb",
    "num_logins_last_30d", "num_features_used", "last_login_days_ago",
    "num_support_calls_3m", "num_complaints_6m", "avg_support_resolution_hours",
    "num_late_payments", "nps_score", "email_open_rate", "referrals_made",
    "plan_encoded", "contract_encoded", "payment_encoded",
    "charges_per_tenure", "total_vs_expected_ratio", "logins_per_feature", "is_dormant",
    "engagement_score", "support_distress_score", "calls_per_tenure", "is_promoter",
    "is_detractor", "is_long_tenure", "risk_composite",
    "rolling_avg_logins_30d", "rolling_avg_support_calls", "prev_monthly_charges",
    "charges_change_pct",
]

# Features stored as integers in the feature table; the rest are doubles.
INT_FEATURES = {
    "tenure_months", "num_logins_last_30d", "num_features_used", "last_login_days_ago",
    "num_support_calls_3m", "num_complaints_6m", "num_late_payments", "nps_score",
    "referrals_made", "plan_encoded", "contract_encoded", "payment_encoded", "is_dormant",
    "support_distress_score", "is_promoter", "is_detractor", "is_long_tenure",
}

LABEL = "churned"

# Fixed ordinal codes; matching is exact and anything else maps to 0.
PLAN_CODES = {"Basic": 0, "Standard": 1, "Premium": 2, "Enterprise": 3}
CONTRACT_CODES = {"monthly": 0, "annual": 1, "biennial": 2}
PAYMENT_CODES = {"credit_card": 0, "bank_transfer": 1, "paypal": 2, "direct_debit": 3}

# Cleaning rules of the feature job: required columns and inclusive ranges.
REQUIRED_COLUMNS = ["customer_id", "churned", "tenure_months", "monthly_charges"]
RANGE_BOUNDS = {
    "monthly_charges": (5.0, 500.0),
    "tenure_months": (0, 120),
    "num_support_calls_3m": (0, 50),
}
WINDOW_COLUMNS = [
    "rolling_avg_logins_30d", "rolling_avg_support_calls",
    "prev_monthly_charges", "charges_change_pct",
]
ROLLING_WINDOW_SECONDS = 30 * 24 * 3600

# Drift monitoring: monitored columns, bin count, alert threshold, slice lengths.
DRIFT_COLUMNS = [
    "monthly_charges", "tenure_months", "num_support_calls_3m", "nps_score",
    "email_open_rate", "engagement_score",
]
DRIFT_BINS = 10
DRIFT_THRESHOLD = 0.2
PSI_FLOOR = 0.0001
RECENT_DAYS = 7
BASELINE_DAYS = 30

# Scoring: decision threshold, risk tiers, high-risk counter, top factors.
DECISION_THRESHOLD = 0.5
RISK_TIERS = [(0.25, "low"), (0.50, "medium"), (0.75, "high")]
TOP_TIER = "critical"
HIGH_RISK_PROBABILITY = 0.7
TOP_FACTORS = 5
PROMOTION_MIN_GAIN = 0.005

# Serving monitor histogram bounds (upper bounds, cumulative).
SCORE_BUCKETS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0]

# Scoring request schema: (field, kind, low, high, default). kind is "int" or
# "double"; None for a bound means unbounded; default None means required.
REQUEST_FIELDS = [
    ("tenure_months", "int", 0, 120, None),
    ("monthly_charges", "double", 0, 1000, None),
    ("total_charges", "double", 0, None, None),
    ("plan_encoded", "int", 0, 3, None),
    ("contract_encoded", "int", 0, 2, None),
    ("payment_encoded", "int", 0, 3, None),
    ("avg_monthly_usage_gb", "double", 0, None, 50.0),
    ("num_logins_last_30d", "int", 0, None, 10),
    ("num_features_used", "int", 0, 50, 5),
    ("last_login_days_ago", "int", 0, 365, 3),
    ("num_support_calls_3m", "int", 0, 100, 0),
    ("num_complaints_6m", "int", 0, 50, 0),
    ("avg_support_resolution_hours", "double", 0, None, 24.0),
    ("num_late_payments", "int", 0, 50, 0),
    ("nps_score", "int", 0, 10, 7),
    ("email_open_rate", "double", 0, 1, 0.4),
    ("referrals_made", "int", 0, None, 0),
    ("billing_issues_flag", "int", 0, 1, 0),
]

# Sampling, splitting and oversampling.
SEED = 42
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.25
FOLDS = 5
SAMPLE_ROWS = 500
SMOTE_NEIGHBOURS = 5

# Boosted-tree search space: (name, low, high, kind) with kind int, float or log.
SEARCH_SPACE = [
    ("n_estimators", 200, 1000, "int"),
    ("max_depth", 3, 9, "int"),
    ("learning_rate", 0.01, 0.3, "log"),
    ("subsample", 0.6, 1.0, "float"),
    ("colsample_bytree", 0.6, 1.0, "float"),
    ("min_child_weight", 1, 10, "float"),
    ("gamma", 0.0, 1.0, "float"),
    ("reg_alpha", 1e-8, 10.0, "log"),
    ("reg_lambda", 1e-8, 10.0, "log"),
]
SEARCH_TRIALS = 50
EARLY_STOPPING_ROUNDS = 50
