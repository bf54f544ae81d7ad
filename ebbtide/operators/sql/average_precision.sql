-- Step-wise average precision per scored group over distinct score cuts, DuckDB.
WITH s AS (
  SELECT model_version, eval_set, fold, score, sum(churned) AS pos, sum(1 - churned) AS neg
  FROM eval_scores GROUP BY ALL
), c AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY model_version, eval_set, fold ORDER BY score DESC) AS tp,
    sum(neg) OVER (PARTITION BY model_version, eval_set, fold ORDER BY score DESC) AS fp,
    sum(pos) OVER (PARTITION BY model_version, eval_set, fold) AS p_all
  FROM s
)
SELECT model_version, eval_set, fold,
  CASE WHEN max(p_all) > 0 THEN sum(pos / p_all::DOUBLE * tp / (tp + fp)::DOUBLE) END AS ap
FROM c GROUP BY ALL
