WITH req AS (
  SELECT request_id, value_date, amount_minor, upper(trim(from_ccy)) AS from_ccy, upper(trim(to_ccy)) AS to_ccy FROM conversion_requests),
eur AS (SELECT quote AS ccy, date, consensus_rate AS leg FROM consensus WHERE base = 'EUR' AND quote <> 'EUR'),
sides AS (
  SELECT r.*,
    CASE WHEN from_ccy = 'EUR' THEN 1.0 ELSE (SELECT leg FROM eur WHERE eur.ccy = r.from_ccy AND eur.date <= r.value_date ORDER BY date DESC LIMIT 1) END AS from_leg,
    CASE WHEN from_ccy = 'EUR' THEN value_date ELSE (SELECT date FROM eur WHERE eur.ccy = r.from_ccy AND eur.date <= r.value_date ORDER BY date DESC LIMIT 1) END AS from_date,
    CASE WHEN to_ccy = 'EUR' THEN 1.0 ELSE (SELECT leg FROM eur WHERE eur.ccy = r.to_ccy AND eur.date <= r.value_date ORDER BY date DESC LIMIT 1) END AS to_leg,
    CASE WHEN to_ccy = 'EUR' THEN value_date ELSE (SELECT date FROM eur WHERE eur.ccy = r.to_ccy AND eur.date <= r.value_date ORDER BY date DESC LIMIT 1) END AS to_date,
    (SELECT minor_units FROM currencies WHERE code = r.from_ccy) AS fu, (SELECT minor_units FROM currencies WHERE code = r.to_ccy) AS tu
  FROM req r),
priced AS (
  SELECT *, value_date IS NOT NULL AND fu IS NOT NULL AND tu IS NOT NULL AND (from_ccy = to_ccy OR (from_leg IS NOT NULL AND to_leg IS NOT NULL)) AS ok FROM sides)
SELECT request_id, from_ccy, to_ccy,
  CASE WHEN ok THEN CASE WHEN from_ccy = to_ccy THEN 1.0 ELSE to_leg / from_leg END END AS rate,
  CASE WHEN ok THEN coalesce(least(from_date, to_date), value_date) END AS rate_date,
  CASE WHEN ok THEN CAST(round(amount_minor * (CASE WHEN from_ccy = to_ccy THEN 1.0 ELSE to_leg / from_leg END) * pow(10.0, tu - fu)) AS BIGINT) END AS converted_minor,
  value_date
FROM priced
