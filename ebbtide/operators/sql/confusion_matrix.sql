-- Confusion counts per scored group at threshold 0.5, DuckDB.
SELECT model_version, eval_set, fold,
  count_if(churned <> 1 AND score < 0.5) AS tn, count_if(churned <> 1 AND score >= 0.5) AS fp,
  count_if(churned = 1 AND score < 0.5) AS fn, count_if(churned = 1 AND score >= 0.5) AS tp
FROM eval_scores GROUP BY ALL
