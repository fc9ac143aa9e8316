SELECT 'currencies' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM currencies
UNION ALL SELECT 'market_holidays', count(*) FROM market_holidays
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'fx_observations', count(*) FROM fx_observations
UNION ALL SELECT 'rate_responses', count(*) FROM rate_responses
UNION ALL SELECT 'conversion_requests', count(*) FROM conversion_requests
