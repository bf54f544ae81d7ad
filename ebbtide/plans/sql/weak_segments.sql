-- Ranking quality and missed churners per customer group (DuckDB), over a view
-- `flat` of flattened snapshots.
scored AS (SELECT event_id, model_version, score, churned AS y FROM eval_scores WHERE eval_set = 'holdout'),
long AS (
  SELECT event_id, unnest([1, 2, 3, 4, 5]) AS place,
    unnest(['age_group', 'region', 'plan', 'contract_type', 'payment_method']) AS attribute,
    unnest([age_group, region, plan, contract_type, payment_method]) AS value
  FROM flat
),
known AS (SELECT * FROM long WHERE value IS NOT NULL),
members AS (
  SELECT event_id, attribute AS attribute_1, value AS value_1, NULL AS attribute_2, NULL AS value_2 FROM known
  UNION ALL
  SELECT a.event_id, a.attribute, a.value, b.attribute, b.value FROM known a JOIN known b ON a.event_id = b.event_id AND a.place < b.place
  UNION ALL
  SELECT event_id, NULL, NULL, NULL, NULL FROM scored GROUP BY event_id
),
ranked AS (
  SELECT model_version, attribute_1, value_1, attribute_2, value_2, score, y,
    rank() OVER (PARTITION BY model_version, attribute_1, value_1, attribute_2, value_2 ORDER BY score)
    + (count(*) OVER (PARTITION BY model_version, attribute_1, value_1, attribute_2, value_2, score) - 1) / 2.0 AS r
  FROM scored JOIN members USING (event_id)
),
figures AS (
  SELECT model_version, attribute_1, value_1, attribute_2, value_2, count(*)::BIGINT AS snapshots,
    (sum(r) FILTER (y = 1) - count_if(y = 1) * (count_if(y = 1) + 1) / 2.0) / nullif(count_if(y = 1) * count_if(y <> 1), 0) AS auc,
    count_if(y = 1 AND score < 0.5) / nullif(count_if(y = 1), 0) AS missed_share
  FROM ranked GROUP BY ALL
)
SELECT f.*, f.auc - o.auc AS auc_gap
FROM figures f JOIN figures o ON o.model_version = f.model_version AND o.attribute_1 IS NULL
WHERE f.attribute_1 IS NOT NULL
