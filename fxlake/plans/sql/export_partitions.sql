SELECT base, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS row_count FROM analysis GROUP BY ALL
