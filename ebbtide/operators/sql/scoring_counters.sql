-- Serving counters over the whole prediction log, DuckDB.
SELECT count_if(status = 'success')::BIGINT AS success_requests,
  count_if(status = 'error')::BIGINT AS error_requests,
  count_if(status = 'success' AND churn_probability > 0.7)::BIGINT AS high_risk,
  sum(CASE WHEN status = 'success' THEN churn_probability END) AS probability_sum,
  sum(CASE WHEN status = 'success' THEN latency_seconds END) AS latency_sum
FROM prediction_log
