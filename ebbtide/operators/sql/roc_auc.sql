-- Exact ROC AUC per scored group via average ranks (Mann-Whitney), DuckDB.
WITH r AS (
  SELECT model_version, eval_set, fold, churned,
    rank() OVER (PARTITION BY model_version, eval_set, fold ORDER BY score)
      + (count(*) OVER (PARTITION BY model_version, eval_set, fold, score) - 1) / 2.0 AS avg_rank
  FROM eval_scores
)
SELECT model_version, eval_set, fold,
  CASE WHEN sum(churned) > 0 AND sum(1 - churned) > 0 THEN
    (sum(CASE WHEN churned = 1 THEN avg_rank ELSE 0 END) - sum(churned) * (sum(churned) + 1) / 2.0)
    / (sum(churned)::DOUBLE * sum(1 - churned)::DOUBLE) END AS auc,
  sum(churned)::BIGINT AS positives, sum(1 - churned)::BIGINT AS negatives
FROM r GROUP BY ALL
