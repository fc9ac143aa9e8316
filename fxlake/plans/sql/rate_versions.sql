SELECT provider_id, base, quote, date,
  CAST(row_number() OVER w AS INTEGER) AS version, rate, msg_id, received_at AS valid_from,
  lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM unique_valid WINDOW w AS (PARTITION BY provider_id, base, quote, date ORDER BY seq, received_at, msg_id)
