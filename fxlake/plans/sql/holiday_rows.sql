SELECT provider_id, base, quote, date, rate,
  EXISTS (SELECT 1 FROM market_holidays h WHERE h.currency = s.base AND h.holiday_on = s.date) AS closed_base,
  EXISTS (SELECT 1 FROM market_holidays h WHERE h.currency = s.quote AND h.holiday_on = s.date) AS closed_quote
FROM silver s
WHERE EXISTS (SELECT 1 FROM market_holidays h WHERE h.holiday_on = s.date AND h.currency IN (s.base, s.quote))
