-- Median of the providers' clean rates per pair and date, with count and range.
SELECT base, quote, date, count(*) AS providers, median(rate) AS consensus_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM silver
GROUP BY base, quote, date
