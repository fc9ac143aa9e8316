SELECT provider_id, base, quote, date, rate FROM latest
