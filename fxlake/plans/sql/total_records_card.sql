SELECT CAST(count(*) AS BIGINT) AS total_records FROM analysis
