-- Missing, unreadable and unaccepted values per payload attribute and day of
-- ingestion (DuckDB).
WITH attributes(attribute, kind, codes, lo, hi) AS (VALUES
  ('age_group', 'text', NULL, NULL, NULL), ('region', 'text', NULL, NULL, NULL),
  ('plan', 'text', ['Basic', 'Standard', 'Premium', 'Enterprise'], NULL, NULL),
  ('contract_type', 'text', ['monthly', 'annual', 'biennial'], NULL, NULL),
  ('payment_method', 'text', ['credit_card', 'bank_transfer', 'paypal', 'direct_debit'], NULL, NULL),
  ('tenure_months', 'int', NULL, 0, 120), ('monthly_charges', 'double', NULL, 5, 500), ('total_charges', 'double', NULL, NULL, NULL),
  ('avg_monthly_usage_gb', 'double', NULL, NULL, NULL), ('num_logins_last_30d', 'int', NULL, NULL, NULL),
  ('num_features_used', 'int', NULL, NULL, NULL), ('last_login_days_ago', 'int', NULL, NULL, NULL),
  ('num_support_calls_3m', 'int', NULL, 0, 50), ('num_complaints_6m', 'int', NULL, NULL, NULL),
  ('avg_support_resolution_hours', 'double', NULL, NULL, NULL), ('num_late_payments', 'int', NULL, NULL, NULL),
  ('billing_issues_flag', 'int', NULL, NULL, NULL), ('nps_score', 'int', NULL, NULL, NULL), ('email_open_rate', 'double', NULL, NULL, NULL),
  ('referrals_made', 'int', NULL, NULL, NULL), ('churned', 'int', NULL, NULL, NULL)
),
texts AS (
  SELECT a.*, r.ingested_at::DATE AS day, json_extract_string(r.payload, '$.' || a.attribute) AS text
  FROM raw_events r CROSS JOIN attributes a
),
read AS (
  SELECT *, CASE WHEN regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN
    CASE kind WHEN 'int' THEN TRY_CAST(trunc(TRY_CAST(text AS DECIMAL(38,18))) AS INTEGER)::DOUBLE WHEN 'double' THEN TRY_CAST(text AS DOUBLE) END END AS number
  FROM texts
)
SELECT attribute, day, count(*)::BIGINT AS events, count_if(text IS NULL)::BIGINT AS missing,
  count_if(kind <> 'text' AND text IS NOT NULL AND number IS NULL)::BIGINT AS unreadable,
  count_if(CASE WHEN codes IS NOT NULL THEN NOT list_contains(codes, text) WHEN lo IS NOT NULL THEN number NOT BETWEEN lo AND hi ELSE false END)::BIGINT AS unaccepted
FROM read GROUP BY attribute, day
