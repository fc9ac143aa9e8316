SELECT quote, CAST(count(*) AS BIGINT) AS row_count FROM silver GROUP BY quote ORDER BY quote
