-- Euro legs: every currency quoted against EUR on a date, plus EUR itself at 1.
SELECT date, quote AS ccy, consensus_rate AS leg FROM consensus WHERE base = 'EUR' AND quote <> 'EUR'
UNION ALL
SELECT DISTINCT date, 'EUR', 1.0 FROM consensus WHERE base = 'EUR' AND quote <> 'EUR'
