SELECT response_id, provider_id, status,
  CAST(CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END AS INTEGER) AS record_count,
  coalesce(status = 200 AND CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END > 0, false) AS ok
FROM rate_responses
