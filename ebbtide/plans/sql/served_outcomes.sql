-- Served predictions judged by the customer's next labelled snapshot (DuckDB),
-- over a view `flat` of flattened snapshots.
served AS (
  SELECT log_id, model_version, customer_id, served_at, churn_probability AS p,
    date_trunc('week', served_at)::DATE AS week_start
  FROM prediction_log WHERE status = 'success' AND churn_probability IS NOT NULL AND customer_id IS NOT NULL
),
judged AS (
  SELECT s.log_id, s.model_version, s.week_start, s.p,
    arg_min(f.churned, (f.event_timestamp, f.event_id)) AS y
  FROM served s LEFT JOIN flat f
    ON f.customer_id = s.customer_id AND f.event_timestamp > s.served_at AND f.churned IN (0, 1)
  GROUP BY ALL
),
pairs AS (
  SELECT a.model_version, a.week_start, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM judged a JOIN judged b ON a.model_version = b.model_version AND a.week_start = b.week_start AND a.y = 1 AND b.y = 0
  GROUP BY ALL
)
SELECT model_version, week_start, count(*)::BIGINT AS served, count(y)::BIGINT AS matched,
  avg(p) FILTER (y IS NOT NULL) AS mean_probability, avg(y) AS churn_rate, avg((p - y) * (p - y)) AS brier, any_value(auc) AS auc
FROM judged LEFT JOIN pairs USING (model_version, week_start)
GROUP BY model_version, week_start
