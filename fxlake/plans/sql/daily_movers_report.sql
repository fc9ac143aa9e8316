SELECT provider_id, base, quote, daily_change_pct FROM latest WHERE daily_change_pct IS NOT NULL ORDER BY daily_change_pct DESC, base, quote, provider_id
