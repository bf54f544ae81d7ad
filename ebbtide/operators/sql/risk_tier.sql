-- Decision flag and risk tier per served probability, DuckDB.
SELECT l.log_id, round(l.churn_probability, 4) AS churn_probability,
  l.churn_probability >= coalesce(r.decision_threshold, 0.5) AS churn_prediction,
  CASE WHEN l.churn_probability < 0.25 THEN 'low' WHEN l.churn_probability < 0.5 THEN 'medium'
       WHEN l.churn_probability < 0.75 THEN 'high' ELSE 'critical' END AS risk_tier
FROM prediction_log l LEFT JOIN model_registry r USING (model_version)
WHERE l.status = 'success' AND l.churn_probability IS NOT NULL
