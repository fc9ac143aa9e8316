WITH arr AS (
  SELECT response_id, provider_id, from_json(body, '[{"date":"VARCHAR","base":"VARCHAR","quote":"VARCHAR","rate":"DOUBLE"}]') AS recs
  FROM rate_responses WHERE from_date IS NOT NULL AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)
SELECT response_id, CAST(i AS INTEGER) AS position, provider_id, recs[i].base AS base, recs[i].date AS date, recs[i].quote AS quote, recs[i].rate AS rate
FROM arr, generate_series(1, len(recs)) g(i)
