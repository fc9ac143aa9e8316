SELECT provider_id, base, quote, rate FROM latest ORDER BY rate DESC, base, quote, provider_id
