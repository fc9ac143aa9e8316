-- Every feed row with normalised codes, typed date and rate, and the first failing check.
SELECT *, CASE WHEN base IS NULL OR base NOT IN (SELECT code FROM currencies) THEN 'bad_base'
               WHEN quote IS NULL OR quote NOT IN (SELECT code FROM currencies) THEN 'bad_quote'
               WHEN date IS NULL THEN 'bad_date'
               WHEN rate IS NULL OR NOT isfinite(rate) OR rate <= 0 THEN 'bad_rate' END AS reason
FROM (
  SELECT msg_id, provider_id, base AS raw_base, quote AS raw_quote, date AS raw_date, rate AS raw_rate, seq, received_at,
         upper(trim(base)) AS base, upper(trim(quote)) AS quote,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(rate), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(rate) AS DOUBLE) END AS rate
  FROM fx_observations) v
