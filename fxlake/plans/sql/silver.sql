-- Clean rates: valid feed rows, winner per business key (highest seq, then
-- latest received_at, then highest msg_id). extracted_at is the newest arrival.
SELECT provider_id, base, date, quote, rate,
       (SELECT max(received_at) FROM fx_observations) AS extracted_at, msg_id, seq, received_at
FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY provider_id, base, quote, date
                           ORDER BY seq DESC, received_at DESC, msg_id DESC) = 1
