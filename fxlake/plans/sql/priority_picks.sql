SELECT base, quote, date, provider_id, rate FROM (
  SELECT s.*, p.priority FROM silver s LEFT JOIN providers p USING (provider_id))
QUALIFY row_number() OVER (PARTITION BY base, quote, date ORDER BY priority IS NULL, priority, provider_id) = 1
