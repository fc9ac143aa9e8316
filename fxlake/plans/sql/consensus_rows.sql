SELECT base, quote, date, CAST(providers AS BIGINT) AS providers, consensus_rate, min_rate, max_rate FROM consensus
