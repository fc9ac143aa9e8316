-- Each planned request with the reply to its address: the first final answer within four calls, else the fourth.
SELECT p.request_id, p.provider_id, p.from_date, p.requested_at, c.status, c.body
FROM (
  SELECT *, endpoint || '?' || coalesce('from=' || strftime(from_date, '%Y-%m-%d') || '&', '') || 'base=' || upper(trim(base)) || '&quotes='
    || array_to_string([upper(trim(q)) FOR q IN quotes IF q IS NOT NULL], ',') AS url
  FROM rate_requests) p
JOIN (
  SELECT DISTINCT url, attempt, status, body FROM api_replay
  WHERE attempt <= 4 AND (attempt = 4 OR (status <> 429 AND status NOT BETWEEN 500 AND 599))
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1) c USING (url)
