-- Flattened snapshot attributes of every raw event (DuckDB).
SELECT event_id, customer_id, event_timestamp, ingested_at,
    json_extract_string(payload, '$.age_group') AS age_group,
    json_extract_string(payload, '$.region') AS region,
    json_extract_string(payload, '$.plan') AS plan,
    json_extract_string(payload, '$.contract_type') AS contract_type,
    json_extract_string(payload, '$.payment_method') AS payment_method,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.tenure_months'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.tenure_months') AS DECIMAL(38,18))) AS INTEGER) END AS tenure_months,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.monthly_charges'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(json_extract_string(payload, '$.monthly_charges') AS DOUBLE) END AS monthly_charges,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.total_charges'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(json_extract_string(payload, '$.total_charges') AS DOUBLE) END AS total_charges,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.avg_monthly_usage_gb'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(json_extract_string(payload, '$.avg_monthly_usage_gb') AS DOUBLE) END AS avg_monthly_usage_gb,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.num_logins_last_30d'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.num_logins_last_30d') AS DECIMAL(38,18))) AS INTEGER) END AS num_logins_last_30d,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.num_features_used'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.num_features_used') AS DECIMAL(38,18))) AS INTEGER) END AS num_features_used,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.last_login_days_ago'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.last_login_days_ago') AS DECIMAL(38,18))) AS INTEGER) END AS last_login_days_ago,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.num_support_calls_3m'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.num_support_calls_3m') AS DECIMAL(38,18))) AS INTEGER) END AS num_support_calls_3m,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.num_complaints_6m'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.num_complaints_6m') AS DECIMAL(38,18))) AS INTEGER) END AS num_complaints_6m,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.avg_support_resolution_hours'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(json_extract_string(payload, '$.avg_support_resolution_hours') AS DOUBLE) END AS avg_support_resolution_hours,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.num_late_payments'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.num_late_payments') AS DECIMAL(38,18))) AS INTEGER) END AS num_late_payments,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.billing_issues_flag'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.billing_issues_flag') AS DECIMAL(38,18))) AS INTEGER) END AS billing_issues_flag,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.nps_score'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.nps_score') AS DECIMAL(38,18))) AS INTEGER) END AS nps_score,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.email_open_rate'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(json_extract_string(payload, '$.email_open_rate') AS DOUBLE) END AS email_open_rate,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.referrals_made'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.referrals_made') AS DECIMAL(38,18))) AS INTEGER) END AS referrals_made,
    CASE WHEN regexp_full_match(json_extract_string(payload, '$.churned'), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(payload, '$.churned') AS DECIMAL(38,18))) AS INTEGER) END AS churned
FROM raw_events
