SELECT provider_id, base, quote, date, rate,
  CASE WHEN count(rate) OVER w7 = 7 THEN avg(rate) OVER w7 END AS ma_7,
  CASE WHEN count(rate) OVER w30 = 30 THEN avg(rate) OVER w30 END AS ma_30
FROM silver
WINDOW w7 AS (PARTITION BY provider_id, base, quote ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY provider_id, base, quote ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
