SELECT provider_id, base, quote, date, rate, previous_rate, daily_change_pct,
  CASE WHEN daily_change_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM analysis WHERE abs(daily_change_pct) >= 3.0
