WITH r AS (
  SELECT provider_id, base, quote, date, rate,
         max(rate) OVER (PARTITION BY provider_id, base, quote ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM silver),
d AS (SELECT *, (1 - rate / peak) * 100 AS dd FROM r),
w AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY provider_id, base, quote ORDER BY dd DESC, date) = 1)
SELECT provider_id, base, quote, CAST(round(CAST(CAST(dd AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS max_drawdown_pct,
  CASE WHEN CAST(round(CAST(CAST(dd AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) > 0 THEN (SELECT min(s.date) FROM silver s WHERE s.provider_id = w.provider_id AND s.base = w.base AND s.quote = w.quote AND s.date <= w.date AND s.rate = w.peak) END AS peak_date,
  CASE WHEN CAST(round(CAST(CAST(dd AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) > 0 THEN date END AS trough_date
FROM w
