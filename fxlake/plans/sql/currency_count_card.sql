SELECT CAST(count(DISTINCT quote) AS BIGINT) AS number_of_currencies FROM analysis
