WITH newest AS (SELECT max(date) AS d FROM legs),
made AS (
  SELECT r.account_id, r.amount_minor, c.from_ccy, c.to_ccy, c.converted_minor
  FROM converted_requests c JOIN conversion_requests r USING (request_id) WHERE c.converted_minor IS NOT NULL AND c.value_date <= (SELECT d FROM newest)),
held AS (
  SELECT account_id, currency, CAST(sum(minor) AS BIGINT) AS position_minor
  FROM (SELECT account_id, from_ccy AS currency, -amount_minor AS minor FROM made UNION ALL SELECT account_id, to_ccy, converted_minor FROM made)
  GROUP BY ALL),
newest_leg AS (SELECT ccy, CASE WHEN ccy = 'EUR' THEN 1.0 ELSE arg_max(leg, date) END AS rate FROM legs GROUP BY ccy)
SELECT h.account_id, h.currency, h.position_minor, l.rate, h.position_minor / pow(10.0, c.minor_units) / l.rate AS value_eur
FROM held h LEFT JOIN newest_leg l ON l.ccy = h.currency LEFT JOIN currencies c ON c.code = h.currency
