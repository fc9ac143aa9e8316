SELECT CAST(count(*) AS BIGINT) AS series_count, CAST(min(n) AS BIGINT) AS min_rows, CAST(max(n) AS BIGINT) AS max_rows,
       coalesce(min(n) = max(n), true) AS balanced
FROM (SELECT count(*) AS n FROM silver GROUP BY provider_id, base, quote) s
