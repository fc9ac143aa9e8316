SELECT date, provider_id, base, quote, daily_change_pct FROM analysis WHERE daily_change_pct IS NOT NULL ORDER BY date, base, quote, provider_id
