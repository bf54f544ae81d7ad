-- Per-class precision, recall, F1 and support per scored group at 0.5, DuckDB.
WITH cm AS (
  SELECT model_version, eval_set, fold,
    count_if(churned <> 1 AND score < 0.5) AS tn, count_if(churned <> 1 AND score >= 0.5) AS fp,
    count_if(churned = 1 AND score < 0.5) AS fn, count_if(churned = 1 AND score >= 0.5) AS tp
  FROM eval_scores GROUP BY ALL
), pc AS (
  SELECT model_version, eval_set, fold, 0 AS class, tn AS hit, fn AS wrong, fp AS missed FROM cm
  UNION ALL
  SELECT model_version, eval_set, fold, 1 AS class, tp AS hit, fp AS wrong, fn AS missed FROM cm
), pr AS (
  SELECT *, coalesce(hit / nullif(hit + wrong, 0)::DOUBLE, 0.0) AS precision,
    coalesce(hit / nullif(hit + missed, 0)::DOUBLE, 0.0) AS recall FROM pc
)
SELECT model_version, eval_set, fold, class::INTEGER AS class, precision, recall,
  coalesce(2.0 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, (hit + missed)::BIGINT AS support
FROM pr
