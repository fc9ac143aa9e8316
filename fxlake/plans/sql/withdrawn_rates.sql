WITH marked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = s.provider_id AND lower(trim(p.status)) = 'suspended') AS gone FROM silver s)
SELECT base, quote, date, count(*) AS old_providers, median(rate) AS old_rate,
       count(*) FILTER (NOT gone) AS new_providers, median(rate) FILTER (NOT gone) AS new_rate
FROM marked GROUP BY base, quote, date HAVING bool_or(gone)
