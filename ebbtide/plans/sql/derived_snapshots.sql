-- Derived per-snapshot columns over a view `flat` of flattened snapshots (DuckDB).
SELECT *,
    monthly_charges / nullif(CAST(tenure_months AS DOUBLE) + 1.0, 0) AS charges_per_tenure,
    total_charges / nullif(monthly_charges * CAST(tenure_months AS DOUBLE) + 1.0, 0) AS total_vs_expected_ratio,
    CAST(num_logins_last_30d AS DOUBLE) / nullif(CAST(num_features_used AS DOUBLE) + 1.0, 0) AS logins_per_feature,
    CAST(num_support_calls_3m AS DOUBLE) / nullif(CAST(tenure_months AS DOUBLE) + 1.0, 0) AS calls_per_tenure,
    CAST(last_login_days_ago > 30 AS INTEGER) AS is_dormant,
    CAST(nps_score >= 9 AS INTEGER) AS is_promoter,
    CAST(nps_score <= 6 AS INTEGER) AS is_detractor,
    CAST(tenure_months >= 24 AS INTEGER) AS is_long_tenure,
    (CAST(num_logins_last_30d AS DOUBLE) * 0.4::DOUBLE + CAST(num_features_used AS DOUBLE) * 0.3::DOUBLE)
      + email_open_rate * 10.0::DOUBLE * 0.3::DOUBLE AS engagement_score,
    TRY_CAST(CAST(num_support_calls_3m AS BIGINT) * 2 + CAST(num_complaints_6m AS BIGINT) * 3
      + CAST(billing_issues_flag AS BIGINT) * 2 + CAST(num_late_payments AS BIGINT) AS INTEGER) AS support_distress_score,
    CAST(num_support_calls_3m AS DOUBLE) * 0.25::DOUBLE + CAST(num_complaints_6m AS DOUBLE) * 0.20::DOUBLE
      + (1.0::DOUBLE - email_open_rate) * 0.15::DOUBLE + (CAST(last_login_days_ago AS DOUBLE) / 90.0::DOUBLE) * 0.20::DOUBLE
      + CAST(num_late_payments AS DOUBLE) * 0.20::DOUBLE AS risk_composite,
    CAST(CASE plan WHEN 'Basic' THEN 0 WHEN 'Standard' THEN 1 WHEN 'Premium' THEN 2 WHEN 'Enterprise' THEN 3 ELSE 0 END AS INTEGER) AS plan_encoded,
    CAST(CASE contract_type WHEN 'monthly' THEN 0 WHEN 'annual' THEN 1 WHEN 'biennial' THEN 2 ELSE 0 END AS INTEGER) AS contract_encoded,
    CAST(CASE payment_method WHEN 'credit_card' THEN 0 WHEN 'bank_transfer' THEN 1 WHEN 'paypal' THEN 2 WHEN 'direct_debit' THEN 3 ELSE 0 END AS INTEGER) AS payment_encoded,
    coalesce(CAST(floor(epoch_us(event_timestamp) / 1000000.0) AS BIGINT), -4611686018427387904) AS sec
  FROM flat
