SELECT DISTINCT ON (msg_id) msg_id, date AS date_text,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS parsed_date
FROM fx_observations
