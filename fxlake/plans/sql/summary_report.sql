SELECT * FROM (SELECT provider_id, base, quote,
       CAST(round(CAST(CAST(avg(rate) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS average_rate, CAST(round(CAST(CAST(min(rate) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS minimum_rate, CAST(round(CAST(CAST(max(rate) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS maximum_rate,
       CAST(round(CAST(CAST(avg(daily_change_pct) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS average_daily_change_pct, CAST(round(CAST(CAST(avg(change_7d_pct) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS average_7d_change_pct
FROM analysis GROUP BY provider_id, base, quote) s ORDER BY base, quote, provider_id
