SELECT date, CAST(count(*) AS BIGINT) AS row_count FROM analysis GROUP BY date ORDER BY date DESC LIMIT 5
