SELECT e1.date, e1.base AS a, e1.quote AS b, e2.quote AS c, e1.consensus_rate * e2.consensus_rate * e3.consensus_rate AS product
FROM consensus e1 JOIN consensus e2 ON e1.date = e2.date AND e1.quote = e2.base
JOIN consensus e3 ON e3.date = e1.date AND e3.base = e2.quote AND e3.quote = e1.base
WHERE e1.base < e1.quote AND e1.base < e2.quote AND e1.quote <> e2.quote
  AND abs(e1.consensus_rate * e2.consensus_rate * e3.consensus_rate - 1) > 0.005
