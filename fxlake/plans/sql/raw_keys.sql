SELECT DISTINCT provider_id, upper(trim(base)) AS base, upper(trim(quote)) AS quote, date FROM fx_observations
