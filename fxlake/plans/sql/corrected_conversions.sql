WITH euro AS (SELECT * FROM checked WHERE reason IS NULL AND base = 'EUR' AND quote <> 'EUR'),
sides AS (
  SELECT request_id, requested_at, value_date, unnest(['from', 'to']) AS side, unnest([upper(trim(from_ccy)), upper(trim(to_ccy))]) AS ccy
  FROM conversion_requests),
-- The newest date up to the value date of which any message had arrived.
dated AS (
  SELECT s.request_id, s.side, s.ccy, s.requested_at, max(m.date) AS date
  FROM sides s JOIN euro m ON m.quote = s.ccy AND m.date <= s.value_date AND m.received_at <= s.requested_at GROUP BY ALL),
provided AS (
  SELECT d.request_id, d.side, m.provider_id, arg_max(m.rate, (m.seq, m.received_at, m.msg_id)) AS rate
  FROM dated d JOIN euro m ON m.quote = d.ccy AND m.date = d.date AND m.received_at <= d.requested_at GROUP BY ALL),
known AS (SELECT request_id, side, median(rate) AS leg FROM provided GROUP BY ALL),
booked AS (
  SELECT c.*, r.account_id, r.amount_minor,
    CASE WHEN c.value_date IS NULL OR f.code IS NULL OR t.code IS NULL THEN NULL WHEN c.from_ccy = c.to_ccy THEN 1.0
      ELSE (CASE WHEN c.to_ccy = 'EUR' THEN 1.0 ELSE kt.leg END) / (CASE WHEN c.from_ccy = 'EUR' THEN 1.0 ELSE kf.leg END) END AS booked_rate,
    pow(10.0, t.minor_units - f.minor_units) AS scale
  FROM converted_requests c JOIN conversion_requests r USING (request_id)
  LEFT JOIN known kf ON kf.request_id = c.request_id AND kf.side = 'from' LEFT JOIN known kt ON kt.request_id = c.request_id AND kt.side = 'to'
  LEFT JOIN currencies f ON f.code = c.from_ccy LEFT JOIN currencies t ON t.code = c.to_ccy)
SELECT request_id, account_id, to_ccy, booked_rate, CAST(round(amount_minor * booked_rate * scale) AS BIGINT) AS booked_minor,
  rate AS final_rate, converted_minor AS final_minor, converted_minor - CAST(round(amount_minor * booked_rate * scale) AS BIGINT) AS correction_minor
FROM booked
