SELECT value_date, to_ccy, CAST(count(*) AS BIGINT) AS requests, CAST(count(converted_minor) AS BIGINT) AS converted_requests,
  CAST(sum(converted_minor) AS BIGINT) AS total_converted_minor
FROM converted_requests GROUP BY ALL
