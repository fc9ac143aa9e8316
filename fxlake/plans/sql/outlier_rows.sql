SELECT s.provider_id, s.base, s.quote, s.date, s.rate, c.consensus_rate,
       CAST(round(CAST(CAST((s.rate - c.consensus_rate) / c.consensus_rate * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS deviation_pct
FROM silver s JOIN consensus c USING (base, quote, date)
WHERE c.providers >= 3 AND abs((s.rate - c.consensus_rate) / c.consensus_rate * 100) > 1.0
