-- Every element of the usable replies, one row per request and place in the array.
SELECT request_id, provider_id, from_date, requested_at, CAST(i AS INTEGER) AS position, recs[i].base AS base, recs[i].date AS date, recs[i].quote AS quote, recs[i].rate AS rate
FROM (
  SELECT *, from_json(body, '[{"date":"VARCHAR","base":"VARCHAR","quote":"VARCHAR","rate":"DOUBLE"}]') AS recs
  FROM answered_requests WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
  generate_series(1, len(recs)) g(i)
