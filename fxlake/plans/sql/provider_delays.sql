WITH m AS (SELECT DISTINCT ON (msg_id) * FROM fx_observations),
d AS (SELECT provider_id, (epoch_us(received_at) - epoch_us(CAST(CAST(try_strptime(date, '%Y-%m-%d') AS DATE) + 1 AS TIMESTAMP))) / 3600000000.0 AS delay_hours
      FROM m WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
SELECT provider_id, CAST(count(*) AS BIGINT) AS messages, CAST(count(*) FILTER (WHERE delay_hours > 24) AS BIGINT) AS late_messages,
  count(*) FILTER (WHERE delay_hours > 24) / count(*) AS late_share, max(delay_hours) AS max_delay_hours
FROM d GROUP BY provider_id
