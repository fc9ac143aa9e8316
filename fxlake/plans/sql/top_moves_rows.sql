SELECT provider_id, base, quote, date, daily_change_pct, CAST(move_rank AS INTEGER) AS move_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id, base, quote ORDER BY abs(daily_change_pct) DESC, date) AS move_rank
  FROM analysis WHERE daily_change_pct IS NOT NULL) WHERE move_rank <= 10
