WITH m AS (SELECT DISTINCT ON (msg_id) * FROM checked)
SELECT provider_id, time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid_messages
FROM m GROUP BY ALL
