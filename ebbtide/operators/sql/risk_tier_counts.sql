-- Served predictions per model version and risk tier, DuckDB.
WITH t AS (
  SELECT model_version,
    CASE WHEN churn_probability < 0.25 THEN 'low' WHEN churn_probability < 0.5 THEN 'medium'
         WHEN churn_probability < 0.75 THEN 'high' ELSE 'critical' END AS risk_tier
  FROM prediction_log WHERE status = 'success' AND churn_probability IS NOT NULL
)
SELECT model_version, risk_tier, count(*)::BIGINT AS predictions,
  count(*) / (sum(count(*)) OVER (PARTITION BY model_version))::DOUBLE AS share
FROM t GROUP BY model_version, risk_tier
