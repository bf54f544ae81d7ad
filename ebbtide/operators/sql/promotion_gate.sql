-- Challenger '15' against the Production version on the holdout rows both scored, DuckDB.
WITH champ AS (SELECT max(model_version) AS v FROM model_registry WHERE stage = 'Production'),
h AS (SELECT * FROM eval_scores WHERE eval_set = 'holdout'),
common AS (
  SELECT event_id FROM h WHERE model_version = '15'
  INTERSECT SELECT event_id FROM h WHERE model_version = (SELECT v FROM champ)
),
rows AS (
  SELECT 'new' AS role, churned, score FROM h
  WHERE model_version = '15' AND ((SELECT v FROM champ) IS NULL OR event_id IN (SELECT event_id FROM common))
  UNION ALL
  SELECT 'prod', churned, score FROM h WHERE model_version = (SELECT v FROM champ) AND event_id IN (SELECT event_id FROM common)
),
r AS (
  SELECT role, churned, rank() OVER (PARTITION BY role ORDER BY score)
    + (count(*) OVER (PARTITION BY role, score) - 1) / 2.0 AS avg_rank FROM rows
),
auc AS (
  SELECT role, CASE WHEN sum(churned) > 0 AND sum(1 - churned) > 0 THEN
    (sum(CASE WHEN churned = 1 THEN avg_rank ELSE 0 END) - sum(churned) * (sum(churned) + 1) / 2.0)
    / (sum(churned)::DOUBLE * sum(1 - churned)::DOUBLE) END AS auc
  FROM r GROUP BY role
),
g AS (
  SELECT (SELECT auc FROM auc WHERE role = 'new') AS new_auc,
    CASE WHEN (SELECT v FROM champ) IS NULL THEN 0.0 ELSE (SELECT auc FROM auc WHERE role = 'prod') END AS prod_auc
)
SELECT '15' AS challenger_version, (SELECT v FROM champ) AS champion_version, new_auc, prod_auc,
  CASE WHEN new_auc >= prod_auc + 0.005 THEN 'promote_model' ELSE 'skip_promotion' END AS decision
FROM g
