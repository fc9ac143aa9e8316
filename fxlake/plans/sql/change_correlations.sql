WITH ch AS (
  SELECT base, quote, date, consensus_rate / lag(consensus_rate) OVER (PARTITION BY base, quote ORDER BY date) - 1 AS chg FROM consensus)
SELECT a.base, a.quote AS quote_a, b.quote AS quote_b, CAST(count(*) AS BIGINT) AS observations, corr(a.chg, b.chg) AS correlation
FROM ch a JOIN ch b ON a.base = b.base AND a.date = b.date AND a.quote < b.quote
WHERE a.chg IS NOT NULL AND b.chg IS NOT NULL
GROUP BY a.base, a.quote, b.quote HAVING count(*) >= 30
