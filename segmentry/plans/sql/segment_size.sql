-- Rows, devices and app-active devices of each carrier's monthly segment, zeros included.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), carriers AS (
  SELECT unnest(['Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen']) AS carrier
), frame AS (
  SELECT c.carrier, p.period FROM carriers c, (SELECT DISTINCT period FROM activity) p
), nrows AS (
  SELECT x.carrier, a.period, count(*) AS n_rows
  FROM activity a, carriers x
  WHERE list_contains(list_transform(a.connection, lambda c: c.req_carrier_name), x.carrier)
  GROUP BY 1, 2
), active AS (
  SELECT DISTINCT period, ifa FROM activity
  WHERE ifa IS NOT NULL AND len(app) > 0
), sizes AS (
  SELECT s.carrier, s.period, count(DISTINCT s.ifa) AS reach,
         count(DISTINCT CASE WHEN x.ifa IS NOT NULL THEN s.ifa END) AS active_reach
  FROM seg s LEFT JOIN active x ON s.period = x.period AND s.ifa = x.ifa
  GROUP BY 1, 2
)
SELECT f.carrier, f.period, coalesce(n.n_rows, 0) AS n_rows, coalesce(z.reach, 0) AS reach,
       coalesce(z.active_reach, 0) AS active_reach
FROM frame f
LEFT JOIN nrows n ON n.carrier = f.carrier AND n.period = f.period
LEFT JOIN sizes z ON z.carrier = f.carrier AND z.period = f.period
