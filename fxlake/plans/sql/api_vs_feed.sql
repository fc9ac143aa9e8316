WITH arr AS (
  SELECT response_id, provider_id, requested_at, from_json(body, '[{"date":"VARCHAR","base":"VARCHAR","quote":"VARCHAR","rate":"DOUBLE"}]') AS recs
  FROM rate_responses WHERE from_date IS NOT NULL AND status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END),
rec AS (
  SELECT response_id, provider_id, requested_at, i AS position, upper(trim(recs[i].base)) AS base, upper(trim(recs[i].quote)) AS quote,
         CASE WHEN regexp_full_match(recs[i].date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(recs[i].date, '%Y-%m-%d') AS DATE) END AS date,
         recs[i].rate AS rate
  FROM arr, generate_series(1, len(recs)) g(i)),
api AS (
  SELECT provider_id, base, quote, date, rate AS api_rate FROM rec
  WHERE base IN (SELECT code FROM currencies) AND quote IN (SELECT code FROM currencies) AND date IS NOT NULL AND rate > 0 AND isfinite(rate)
  QUALIFY row_number() OVER (PARTITION BY provider_id, base, quote, date ORDER BY requested_at DESC, response_id DESC, position DESC) = 1)
SELECT a.provider_id, a.base, a.quote, a.date, a.api_rate, s.rate AS feed_rate, CAST(round(CAST(CAST((a.api_rate - s.rate) / s.rate * 100 AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS diff_pct
FROM api a JOIN silver s USING (provider_id, base, quote, date)
