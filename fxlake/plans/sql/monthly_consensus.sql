SELECT base, quote, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS days,
       avg(consensus_rate) AS average_rate FROM consensus GROUP BY base, quote, month
