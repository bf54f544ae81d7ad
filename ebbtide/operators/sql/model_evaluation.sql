-- Held-out metrics per model version (AUC, AP, class-1 F1/precision/recall), DuckDB.
WITH h AS (SELECT * FROM eval_scores WHERE eval_set = 'holdout'),
r AS (
  SELECT model_version, churned,
    rank() OVER (PARTITION BY model_version ORDER BY score)
      + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0 AS avg_rank
  FROM h
), auc AS (
  SELECT model_version,
    CASE WHEN sum(churned) > 0 AND sum(1 - churned) > 0 THEN
      (sum(CASE WHEN churned = 1 THEN avg_rank ELSE 0 END) - sum(churned) * (sum(churned) + 1) / 2.0)
      / (sum(churned)::DOUBLE * sum(1 - churned)::DOUBLE) END AS test_auc_roc
  FROM r GROUP BY ALL
), s AS (
  SELECT model_version, score, sum(churned) AS pos, sum(1 - churned) AS neg FROM h GROUP BY ALL
), c AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS tp,
    sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS fp,
    sum(pos) OVER (PARTITION BY model_version) AS p_all FROM s
), ap AS (
  SELECT model_version, CASE WHEN max(p_all) > 0 THEN sum(pos / p_all::DOUBLE * tp / (tp + fp)::DOUBLE) END AS test_avg_precision
  FROM c GROUP BY ALL
), cm AS (
  SELECT model_version, count_if(churned = 1 AND score >= 0.5) AS tp, count_if(churned <> 1 AND score >= 0.5) AS fp,
    count_if(churned = 1 AND score < 0.5) AS fn FROM h GROUP BY ALL
), pr AS (
  SELECT model_version, coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0.0) AS p, coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0.0) AS rc FROM cm
)
SELECT model_version, test_auc_roc, test_avg_precision,
  coalesce(2.0 * p * rc / nullif(p + rc, 0), 0.0) AS test_f1, 0.5::DOUBLE AS test_threshold,
  p AS test_precision_churn, rc AS test_recall_churn
FROM auc JOIN ap USING (model_version) JOIN pr USING (model_version)
