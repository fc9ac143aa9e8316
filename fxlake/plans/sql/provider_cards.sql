WITH m AS (SELECT DISTINCT ON (msg_id) * FROM checked),
f AS (SELECT provider_id, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid, min(received_at) AS first_received, max(received_at) AS last_received FROM m GROUP BY provider_id),
b AS (SELECT provider_id, count(DISTINCT (base, quote)) AS series FROM silver GROUP BY provider_id),
r AS (SELECT provider_id, count(*) AS revised_keys FROM (SELECT provider_id FROM unique_valid GROUP BY provider_id, base, quote, date HAVING count(*) >= 2) GROUP BY provider_id)
SELECT f.provider_id, CAST(f.messages AS BIGINT) AS messages, f.valid / f.messages AS valid_share, CAST(coalesce(b.series, 0) AS BIGINT) AS series,
  CAST(coalesce(r.revised_keys, 0) AS BIGINT) AS revised_keys, first_received, last_received
FROM f LEFT JOIN b USING (provider_id) LEFT JOIN r USING (provider_id)
