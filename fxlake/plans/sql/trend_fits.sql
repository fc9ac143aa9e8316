WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY provider_id, base, quote ORDER BY date DESC) AS back FROM silver),
pts AS (SELECT provider_id, base, quote, date, CAST(60 - back AS DOUBLE) AS t, ln(rate) AS y FROM last WHERE back <= 60),
fit AS (SELECT provider_id, base, quote, max(date) AS last_date, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS icpt
        FROM pts GROUP BY provider_id, base, quote)
SELECT provider_id, base, quote, last_date, slope, exp(icpt + slope * 60) AS forecast_rate FROM fit WHERE n = 60
