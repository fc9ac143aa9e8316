SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT provider_id, upper(trim(base)), upper(trim(quote)), date FROM fx_observations)) AS BIGINT) AS unique_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT provider_id, upper(trim(base)), upper(trim(quote)), date FROM fx_observations)) AS BIGINT) AS duplicate_rows
FROM fx_observations
