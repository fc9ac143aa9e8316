SELECT date, CAST(count(*) AS BIGINT) AS row_count FROM silver GROUP BY date
