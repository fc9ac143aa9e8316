SELECT date, provider_id, base, quote, rate, daily_change_pct, change_7d_pct FROM analysis ORDER BY date, base, quote, provider_id
