-- Newest analysis row of each series.
SELECT * FROM analysis
QUALIFY row_number() OVER (PARTITION BY provider_id, base, quote ORDER BY date DESC) = 1
