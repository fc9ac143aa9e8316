SELECT provider_id, base, date, quote, rate, extracted_at FROM silver
