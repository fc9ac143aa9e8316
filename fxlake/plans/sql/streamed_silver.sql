SELECT provider_id, base, quote, date, rate, msg_id, seq, received_at FROM silver
