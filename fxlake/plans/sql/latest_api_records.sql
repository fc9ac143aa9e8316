SELECT request_id, position, provider_id, base, date, quote, rate FROM answered_records WHERE from_date IS NULL
