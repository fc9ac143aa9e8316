WITH rec AS (
  SELECT provider_id, upper(trim(base)) AS base, upper(trim(quote)) AS quote, rate, requested_at, request_id, position,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date
  FROM answered_records WHERE from_date IS NOT NULL),
kept AS (
  SELECT * FROM rec
  WHERE base IN (SELECT code FROM currencies) AND quote IN (SELECT code FROM currencies) AND date IS NOT NULL AND rate > 0 AND isfinite(rate)
  QUALIFY row_number() OVER (PARTITION BY provider_id, base, quote, date ORDER BY requested_at DESC, request_id DESC, position DESC) = 1),
lagged AS (
  SELECT *, lag(rate) OVER w AS previous_rate, lag(rate, 7) OVER w AS rate_7_days_ago FROM kept
  WINDOW w AS (PARTITION BY provider_id, base, quote ORDER BY date))
SELECT provider_id, base, date, quote, rate, (SELECT max(requested_at) FROM rate_requests) AS extracted_at, previous_rate,
       CAST(round(CAST(CAST((rate - previous_rate) / previous_rate * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS daily_change_pct,
       rate_7_days_ago,
       CAST(round(CAST(CAST((rate - rate_7_days_ago) / rate_7_days_ago * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS change_7d_pct
FROM lagged
