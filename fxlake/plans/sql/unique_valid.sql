-- Valid messages, one per msg_id.
SELECT DISTINCT ON (msg_id) provider_id, base, quote, date, rate, msg_id, seq, received_at
FROM checked WHERE reason IS NULL
