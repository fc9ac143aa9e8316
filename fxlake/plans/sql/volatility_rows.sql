WITH r AS (SELECT provider_id, base, quote, date, ln(rate / lag(rate) OVER (PARTITION BY provider_id, base, quote ORDER BY date)) AS ret FROM silver)
SELECT provider_id, base, quote, date,
  CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility_20
FROM r WINDOW w AS (PARTITION BY provider_id, base, quote ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
