WITH span AS (SELECT provider_id, base, quote, min(date) AS f, max(date) AS l FROM silver GROUP BY ALL),
days AS (SELECT provider_id, base, quote, CAST(unnest(generate_series(f + 1, l - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span WHERE l - f > 1)
SELECT d.provider_id, d.base, d.quote, d.missing_date FROM days d
WHERE isodow(d.missing_date) <= 5
  AND NOT EXISTS (SELECT 1 FROM silver s WHERE s.provider_id = d.provider_id AND s.base = d.base AND s.quote = d.quote AND s.date = d.missing_date)
  AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.holiday_on = d.missing_date AND h.currency IN (d.base, d.quote))
