SELECT x.date, x.base AS a, x.quote AS b, x.consensus_rate AS rate_ab, y.consensus_rate AS rate_ba,
       CAST(round(CAST(CAST((x.consensus_rate * y.consensus_rate - 1) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS gap_pct
FROM consensus x JOIN consensus y ON x.date = y.date AND x.base = y.quote AND x.quote = y.base
WHERE x.base < x.quote
