SELECT provider_id, base, quote, change_7d_pct FROM latest WHERE change_7d_pct IS NOT NULL ORDER BY change_7d_pct DESC, base, quote, provider_id
