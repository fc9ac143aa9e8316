-- Analysis rows: lags by observation and changes rounded half-up on the decimal text.
SELECT provider_id, base, date, quote, rate, extracted_at, previous_rate,
       CAST(round(CAST(CAST((rate - previous_rate) / NULLIF(previous_rate, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS daily_change_pct,
       rate_7_days_ago,
       CAST(round(CAST(CAST((rate - rate_7_days_ago) / NULLIF(rate_7_days_ago, 0) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS change_7d_pct
FROM (
  SELECT *, lag(rate, 1) OVER w AS previous_rate, lag(rate, 7) OVER w AS rate_7_days_ago
  FROM silver
  WINDOW w AS (PARTITION BY provider_id, base, quote ORDER BY date)
) l
