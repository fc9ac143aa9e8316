WITH made AS (
  SELECT r.account_id, r.request_id, c.value_date, c.from_ccy, c.to_ccy, r.amount_minor, c.converted_minor
  FROM converted_requests c JOIN conversion_requests r USING (request_id) WHERE c.converted_minor IS NOT NULL AND c.from_ccy <> c.to_ccy),
moved AS (
  SELECT account_id, request_id, value_date, from_ccy AS currency, -amount_minor AS minor FROM made
  UNION ALL SELECT account_id, request_id, value_date, to_ccy, converted_minor FROM made),
lots AS (
  SELECT *, abs(minor) AS n, sum(abs(minor)) OVER (PARTITION BY account_id, currency, minor > 0 ORDER BY value_date, request_id) AS upto,
    (SELECT l.leg FROM legs l WHERE l.ccy = currency AND l.date <= value_date ORDER BY l.date DESC LIMIT 1) AS leg,
    (SELECT minor_units FROM currencies WHERE code = currency) AS units
  FROM moved WHERE currency <> 'EUR' AND minor <> 0),
pairs AS (
  SELECT b.account_id, b.currency, year(greatest(b.value_date, s.value_date)) AS year,
    least(b.upto, s.upto) - greatest(b.upto - b.n, s.upto - s.n) AS n, 1 / pow(10.0, s.units) / s.leg AS sold, 1 / pow(10.0, b.units) / b.leg AS bought
  FROM lots b JOIN lots s ON b.account_id = s.account_id AND b.currency = s.currency AND b.minor > 0 AND s.minor < 0
    AND b.upto - b.n < s.upto AND s.upto - s.n < b.upto)
SELECT account_id, currency, CAST(year AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS matched_minor, sum(n * sold) AS proceeds_eur, sum(n * bought) AS cost_eur
FROM pairs GROUP BY ALL
