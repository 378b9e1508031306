-- Distinct devices per day and carrier over the daily snapshots, zeros included.
WITH carriers AS (
  SELECT unnest(['Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen']) AS carrier
), seen AS (
  SELECT a.period, c.req_carrier_name AS carrier, count(DISTINCT a.ifa) AS reach
  FROM daily_activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.period, c.carrier, coalesce(s.reach, 0) AS reach
FROM (SELECT DISTINCT period FROM daily_activity) p CROSS JOIN carriers c
LEFT JOIN seen s ON s.period = p.period AND s.carrier = c.carrier
