WITH last AS (SELECT provider_id, base, quote, max(date) AS last_date FROM silver GROUP BY ALL),
d AS (SELECT max(date) AS newest FROM silver)
SELECT provider_id, base, quote, last_date,
  CAST((SELECT count(*) FROM generate_series(last_date + 1, newest, INTERVAL 1 DAY) g(x) WHERE isodow(x) <= 5) AS INTEGER) AS weekdays_behind
FROM last, d
WHERE (SELECT count(*) FROM generate_series(last_date + 1, newest, INTERVAL 1 DAY) g(x) WHERE isodow(x) <= 5) > 5
