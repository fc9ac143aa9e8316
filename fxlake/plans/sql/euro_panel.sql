SELECT date,
  max(consensus_rate) FILTER (WHERE quote = 'AUD') AS aud, max(consensus_rate) FILTER (WHERE quote = 'CAD') AS cad,
  max(consensus_rate) FILTER (WHERE quote = 'CHF') AS chf, max(consensus_rate) FILTER (WHERE quote = 'GBP') AS gbp,
  max(consensus_rate) FILTER (WHERE quote = 'JPY') AS jpy, max(consensus_rate) FILTER (WHERE quote = 'USD') AS usd
FROM consensus WHERE base = 'EUR' AND quote IN ('AUD', 'CAD', 'CHF', 'GBP', 'JPY', 'USD') GROUP BY date
