WITH newest AS (SELECT max(date) AS d FROM legs),
made AS (
  SELECT r.account_id, r.amount_minor, c.from_ccy, c.to_ccy, c.converted_minor
  FROM converted_requests c JOIN conversion_requests r USING (request_id) WHERE c.converted_minor IS NOT NULL AND c.value_date <= (SELECT d FROM newest)),
held AS (
  SELECT account_id, currency, CAST(sum(minor) AS BIGINT) AS position_minor
  FROM (SELECT account_id, from_ccy AS currency, -amount_minor AS minor FROM made UNION ALL SELECT account_id, to_ccy, converted_minor FROM made)
  GROUP BY ALL),
newest_leg AS (SELECT ccy, CASE WHEN ccy = 'EUR' THEN 1.0 ELSE arg_max(leg, date) END AS rate FROM legs GROUP BY ccy)
, valued AS (
  SELECT h.account_id, h.currency, h.position_minor / pow(10.0, c.minor_units) / l.rate AS value_eur
  FROM held h JOIN newest_leg l ON l.ccy = h.currency JOIN currencies c ON c.code = h.currency),
days AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM legs)
  QUALIFY before IS NOT NULL ORDER BY date DESC LIMIT 250),
factors AS (
  SELECT d.date, c.ccy, (SELECT leg FROM legs l WHERE l.ccy = c.ccy AND l.date <= d.before ORDER BY l.date DESC LIMIT 1)
    / (SELECT leg FROM legs l WHERE l.ccy = c.ccy AND l.date <= d.date ORDER BY l.date DESC LIMIT 1) AS factor
  FROM days d CROSS JOIN (SELECT DISTINCT ccy FROM legs) c),
losses AS (
  SELECT v.account_id, f.date, sum(v.value_eur * (1 - coalesce(f.factor, 1))) AS loss
  FROM valued v JOIN factors f ON f.ccy = v.currency GROUP BY ALL)
SELECT account_id, (SELECT sum(abs(value_eur)) FROM valued v WHERE v.account_id = l.account_id) AS exposure_eur, count(*) AS scenarios,
       list_reverse_sort(list(loss))[count(*) // 100 + 1] AS value_at_risk_eur, max(loss) AS worst_loss_eur
FROM losses l GROUP BY account_id
