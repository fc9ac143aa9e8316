WITH rows AS (
  SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_date, trim(rate) AS t FROM fx_observations),
verdicts AS (
  SELECT load_date, base IS NULL OR quote IS NULL OR date IS NULL OR rate IS NULL AS missing,
    date IS NOT NULL AND NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) AS bad_date,
    rate IS NOT NULL AND NOT coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE)) AND TRY_CAST(t AS DOUBLE) > 0, false) AS bad_rate
  FROM rows),
counts AS (
  SELECT load_date, count(*) AS row_count, count(*) FILTER (missing) AS missing_values, count(*) FILTER (bad_date) AS dates, count(*) FILTER (bad_rate) AS rates
  FROM verdicts GROUP BY load_date),
keys AS (SELECT load_date, count(*) AS n FROM (SELECT DISTINCT load_date, provider_id, upper(trim(base)), upper(trim(quote)), date FROM rows) GROUP BY load_date),
checks AS (
  SELECT load_date, row_count, unnest(['missing_values', 'duplicates', 'dates', 'rates']) AS check_name, unnest([missing_values, row_count - n, dates, rates]) AS failed_rows
  FROM counts JOIN keys USING (load_date))
SELECT load_date, check_name, row_count, failed_rows, failed_rows / row_count AS failed_share FROM checks WHERE failed_rows / row_count > 0.05
