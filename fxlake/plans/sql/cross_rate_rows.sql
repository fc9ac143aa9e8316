SELECT a.date, a.ccy AS from_ccy, b.ccy AS to_ccy, b.leg / a.leg AS cross_rate
FROM legs a JOIN legs b ON a.date = b.date AND a.ccy <> b.ccy
