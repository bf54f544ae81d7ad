-- The feature table (DuckDB) over views `flat` and `derived`: customer-history
-- windows over all rows, cleaning, then NULL window values as 0.0.
WITH windowed AS (
  SELECT *,
    avg(num_logins_last_30d) OVER w30 AS rolling_avg_logins_30d,
    avg(num_support_calls_3m) OVER w30 AS rolling_avg_support_calls,
    lag(monthly_charges) OVER (PARTITION BY customer_id ORDER BY event_timestamp ASC NULLS FIRST, event_id ASC) AS prev_monthly_charges
  FROM derived
  WINDOW w30 AS (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)
),
changed AS (
  SELECT *, (monthly_charges - prev_monthly_charges) / nullif(prev_monthly_charges + 1.0, 0) AS charges_change_pct
  FROM windowed
)
SELECT event_id, customer_id, event_timestamp,
  tenure_months, monthly_charges, total_charges, avg_monthly_usage_gb, num_logins_last_30d,
  num_features_used, last_login_days_ago, num_support_calls_3m, num_complaints_6m,
  avg_support_resolution_hours, num_late_payments, nps_score, email_open_rate, referrals_made,
  plan_encoded, contract_encoded, payment_encoded, charges_per_tenure, total_vs_expected_ratio,
  logins_per_feature, is_dormant, engagement_score, support_distress_score, calls_per_tenure,
  is_promoter, is_detractor, is_long_tenure, risk_composite,
  coalesce(CASE WHEN isnan(rolling_avg_logins_30d) THEN NULL ELSE rolling_avg_logins_30d END, 0.0) AS rolling_avg_logins_30d,
  coalesce(CASE WHEN isnan(rolling_avg_support_calls) THEN NULL ELSE rolling_avg_support_calls END, 0.0) AS rolling_avg_support_calls,
  coalesce(CASE WHEN isnan(prev_monthly_charges) THEN NULL ELSE prev_monthly_charges END, 0.0) AS prev_monthly_charges,
  coalesce(CASE WHEN isnan(charges_change_pct) THEN NULL ELSE charges_change_pct END, 0.0) AS charges_change_pct,
  churned
FROM changed
WHERE customer_id IS NOT NULL AND churned IS NOT NULL AND tenure_months IS NOT NULL
  AND monthly_charges IS NOT NULL AND NOT isnan(monthly_charges)
  AND monthly_charges BETWEEN 5 AND 500 AND tenure_months BETWEEN 0 AND 120
  AND num_support_calls_3m BETWEEN 0 AND 50
