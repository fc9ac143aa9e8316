SELECT s.provider_id, s.base, s.quote, s.date, s.rate, r.date AS ref_date, r.rate AS ref_rate,
  CAST(round(CAST(CAST((s.rate - r.rate) / r.rate * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS change_7cd_pct
FROM silver s ASOF LEFT JOIN (SELECT provider_id, base, quote, date, rate, date + 7 AS shifted FROM silver) r
  ON s.provider_id = r.provider_id AND s.base = r.base AND s.quote = r.quote AND s.date >= r.shifted
