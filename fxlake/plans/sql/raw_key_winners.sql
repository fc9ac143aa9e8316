SELECT msg_id, provider_id, upper(trim(base)) AS base, upper(trim(quote)) AS quote, date, rate, seq, received_at
FROM fx_observations
QUALIFY row_number() OVER (PARTITION BY provider_id, upper(trim(base)), upper(trim(quote)), date
                           ORDER BY seq DESC, received_at DESC, msg_id DESC) = 1
