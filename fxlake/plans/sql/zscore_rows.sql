WITH s AS (
  SELECT provider_id, base, quote, date, daily_change_pct,
    count(daily_change_pct) OVER w AS n, avg(daily_change_pct) OVER w AS m, stddev_samp(daily_change_pct) OVER w AS sd
  FROM analysis WINDOW w AS (PARTITION BY provider_id, base, quote ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT provider_id, base, quote, date, daily_change_pct, (daily_change_pct - m) / sd AS z_score
FROM s WHERE n = 60 AND daily_change_pct IS NOT NULL AND sd > 0 AND abs((daily_change_pct - m) / sd) > 4
