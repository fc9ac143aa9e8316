WITH days AS (SELECT DISTINCT date FROM legs),
spans AS (SELECT ccy, min(date) AS first, max(date) AS last FROM legs GROUP BY ccy),
present AS (
  SELECT d.date, s.ccy, (SELECT leg FROM legs l WHERE l.ccy = s.ccy AND l.date <= d.date ORDER BY l.date DESC LIMIT 1) AS leg
  FROM days d JOIN spans s ON d.date BETWEEN s.first AND s.last),
moves AS (SELECT *, ln(lag(leg) OVER (PARTITION BY ccy ORDER BY date) / leg) AS move FROM present),
changes AS (
  SELECT a.date, a.ccy, a.move - (SELECT avg(b.move) FROM moves b WHERE b.date = a.date AND b.ccy <> a.ccy) AS strength_change FROM moves a)
SELECT date, ccy AS currency, strength_change, 100 * exp(coalesce(sum(strength_change) OVER (PARTITION BY ccy ORDER BY date), 0)) AS strength_index FROM changes
