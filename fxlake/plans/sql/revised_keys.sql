SELECT provider_id, base, quote, date, CAST(count(*) AS BIGINT) AS versions,
  arg_min(rate, (seq, received_at, msg_id)) AS first_rate, arg_max(rate, (seq, received_at, msg_id)) AS final_rate,
  CAST(round(CAST(CAST((arg_max(rate, (seq, received_at, msg_id)) - arg_min(rate, (seq, received_at, msg_id))) / arg_min(rate, (seq, received_at, msg_id)) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS change_pct
FROM unique_valid GROUP BY provider_id, base, quote, date HAVING count(*) >= 2
