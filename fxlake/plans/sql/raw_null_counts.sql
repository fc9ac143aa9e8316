SELECT count(*) FILTER (WHERE msg_id IS NULL) AS msg_id, count(*) FILTER (WHERE provider_id IS NULL) AS provider_id,
       count(*) FILTER (WHERE base IS NULL) AS base, count(*) FILTER (WHERE quote IS NULL) AS quote,
       count(*) FILTER (WHERE date IS NULL) AS date, count(*) FILTER (WHERE rate IS NULL) AS rate,
       count(*) FILTER (WHERE seq IS NULL) AS seq, count(*) FILTER (WHERE received_at IS NULL) AS received_at
FROM fx_observations
