SELECT a.date, 'USD' AS base, b.ccy AS quote, b.leg / a.leg AS rate
FROM legs a JOIN legs b ON a.date = b.date AND a.ccy <> b.ccy WHERE a.ccy = 'USD'
