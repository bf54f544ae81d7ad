-- Cumulative histogram of successful request latency, DuckDB.
WITH ok AS (SELECT latency_seconds AS v FROM prediction_log WHERE status = 'success'),
b(le, bound) AS (VALUES ('0.005', 0.005), ('0.01', 0.01), ('0.025', 0.025), ('0.05', 0.05), ('0.1', 0.1),
  ('0.25', 0.25), ('0.5', 0.5), ('1.0', 1.0), ('+Inf', 'inf'::DOUBLE))
SELECT le, (SELECT count(*) FROM ok WHERE v <= bound::DOUBLE)::BIGINT AS count FROM b
