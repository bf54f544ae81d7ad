-- Ten equal-width bin shares per monitored column and slice (DuckDB), over a
-- view `sliced` (slice, monitored columns) and a view `edge_src` (slice whose
-- range defines the edges, slice binned). NULL values stay in the denominator.
long AS (
  SELECT slice, unnest(['monthly_charges', 'tenure_months', 'num_support_calls_3m', 'nps_score',
                        'email_open_rate', 'engagement_score']) AS feature,
         unnest([monthly_charges::DOUBLE, tenure_months::DOUBLE, num_support_calls_3m::DOUBLE, nps_score::DOUBLE,
                 email_open_rate, engagement_score]) AS v
  FROM sliced
),
slice_rows AS (SELECT slice, count(*) AS n FROM sliced GROUP BY slice),
stats AS (
  SELECT slice, feature, min(v) AS mn, max(v) AS mx FROM long WHERE v IS NOT NULL GROUP BY slice, feature
),
edges AS (
  SELECT s.binned AS slice, t.feature,
    CASE WHEN t.mn = t.mx THEN t.mn - 0.5 ELSE t.mn END AS lo,
    CASE WHEN t.mn = t.mx THEN t.mx + 0.5 ELSE t.mx END AS hi
  FROM edge_src s JOIN stats t ON t.slice = s.edge_slice
),
spine AS (
  SELECT slice, feature, unnest(range(10)) AS bin, lo, hi FROM edges
),
bounds AS (
  SELECT slice, feature, bin,
    lo + bin::DOUBLE * (hi - lo) / 10.0 AS bin_low,
    CASE WHEN bin = 9 THEN hi ELSE lo + (bin + 1)::DOUBLE * (hi - lo) / 10.0 END AS bin_high,
    lo + 1.0 * (hi - lo) / 10.0 AS e1
  FROM spine
),
placed AS (
  SELECT l.slice, l.feature,
    (SELECT count(*) FROM bounds b2 WHERE b2.slice = l.slice AND b2.feature = l.feature AND b2.bin >= 1
       AND l.v >= b2.bin_low) AS bin
  FROM long l JOIN edges e ON e.slice = l.slice AND e.feature = l.feature
  WHERE l.v IS NOT NULL
),
counts AS (SELECT slice, feature, bin, count(*) AS c FROM placed GROUP BY ALL),
shares AS (
  SELECT b.slice, b.feature, b.bin, b.bin_low, b.bin_high, coalesce(c.c, 0) / r.n::DOUBLE AS share
  FROM bounds b JOIN slice_rows r ON r.slice = b.slice
  LEFT JOIN counts c ON c.slice = b.slice AND c.feature = b.feature AND c.bin = b.bin
)
