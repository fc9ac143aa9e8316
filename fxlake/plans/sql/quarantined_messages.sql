SELECT DISTINCT ON (msg_id) msg_id, provider_id, raw_base AS base, raw_quote AS quote,
       raw_date AS date, raw_rate AS rate, seq, received_at, reason
FROM checked WHERE reason IS NOT NULL
