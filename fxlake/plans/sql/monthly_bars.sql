SELECT provider_id, base, quote, CAST(date_trunc('month', date) AS DATE) AS month,
  arg_min(rate, date) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, date) AS close_rate,
  CAST(count(*) AS BIGINT) AS observations
FROM silver GROUP BY provider_id, base, quote, month
