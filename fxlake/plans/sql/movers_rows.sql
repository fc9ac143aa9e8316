SELECT provider_id, base, quote, date, rate, daily_change_pct, change_7d_pct FROM latest
ORDER BY daily_change_pct DESC NULLS LAST, base, quote, provider_id
