-- Cumulative histogram of served probabilities, DuckDB.
WITH ok AS (SELECT churn_probability AS p FROM prediction_log WHERE status = 'success' AND churn_probability IS NOT NULL),
b(le, bound) AS (VALUES ('0.1', 0.1), ('0.2', 0.2), ('0.3', 0.3), ('0.4', 0.4), ('0.5', 0.5), ('0.6', 0.6),
  ('0.7', 0.7), ('0.8', 0.8), ('0.9', 0.9), ('1.0', 1.0), ('+Inf', 'inf'::DOUBLE))
SELECT le, (SELECT count(*) FROM ok WHERE p <= bound::DOUBLE)::BIGINT AS count FROM b
