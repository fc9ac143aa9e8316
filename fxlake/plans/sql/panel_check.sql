SELECT provider_id, base, CAST(count(DISTINCT date) AS BIGINT) AS dates, CAST(count(DISTINCT quote) AS BIGINT) AS currencies,
       CAST(count(DISTINCT date) * count(DISTINCT quote) AS BIGINT) AS expected_rows, CAST(count(*) AS BIGINT) AS actual_rows,
       count(DISTINCT date) * count(DISTINCT quote) = count(*) AS complete
FROM silver GROUP BY provider_id, base
