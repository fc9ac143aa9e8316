WITH d AS (
  SELECT s.provider_id, abs((s.rate - c.consensus_rate) / c.consensus_rate * 100) AS dev
  FROM silver s JOIN consensus c USING (base, quote, date)
  WHERE c.providers >= 3)
SELECT provider_id, CAST(count(*) AS BIGINT) AS compared_rates, CAST(count(*) FILTER (WHERE dev <= 1.0) AS BIGINT) AS agreeing_rates,
  count(*) FILTER (WHERE dev <= 1.0) / count(*) AS agreement_share, CAST(round(CAST(CAST(avg(dev) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS mean_abs_deviation_pct
FROM d GROUP BY provider_id
