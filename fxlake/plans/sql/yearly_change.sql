SELECT provider_id, base, quote, CAST(year(date) AS INTEGER) AS year, min(date) AS first_date, arg_min(rate, date) AS first_rate,
  max(date) AS last_date, arg_max(rate, date) AS last_rate,
  CAST(round(CAST(CAST((arg_max(rate, date) - arg_min(rate, date)) / arg_min(rate, date) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS change_pct
FROM silver GROUP BY provider_id, base, quote, year(date)
