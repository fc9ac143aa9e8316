SELECT code, role, CAST(count(*) AS BIGINT) AS row_count FROM (
  SELECT upper(trim(base)) AS code, 'base' AS role FROM fx_observations
  UNION ALL SELECT upper(trim(quote)), 'quote' FROM fx_observations) r
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM currencies)
GROUP BY code, role
