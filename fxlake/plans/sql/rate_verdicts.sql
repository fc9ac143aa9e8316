WITH t AS (SELECT trim(rate) AS t FROM fx_observations),
c AS (
  SELECT CASE WHEN t IS NULL OR t = '' THEN 'missing'
              WHEN regexp_full_match(lower(t), '[+-]?(nan|infinity)') THEN 'non_finite'
              WHEN NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'non_numeric'
              WHEN NOT isfinite(TRY_CAST(t AS DOUBLE)) OR TRY_CAST(t AS DOUBLE) IS NULL THEN 'non_finite'
              WHEN TRY_CAST(t AS DOUBLE) <= 0 THEN 'non_positive'
              ELSE 'valid' END AS verdict
  FROM t)
SELECT v.verdict, CAST(count(c.verdict) AS BIGINT) AS row_count
FROM (VALUES ('missing'), ('non_numeric'), ('non_finite'), ('non_positive'), ('valid')) v(verdict)
LEFT JOIN c ON c.verdict = v.verdict GROUP BY v.verdict
