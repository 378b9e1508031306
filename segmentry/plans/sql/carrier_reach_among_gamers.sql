-- Gamers per named carrier and month, zeros included.
WITH names AS (
  SELECT m.bundle, l.app_l1_name
  FROM app_master m JOIN app_level l ON m.app_level_id = l.app_level_id
), gamers AS (
  SELECT DISTINCT a.period, a.ifa
  FROM activity a, unnest(a.app) AS u(e)
  JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL AND n.app_l1_name = 'Games'
), carriers AS (
  SELECT unnest(['Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen']) AS carrier
), seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), counts AS (
  SELECT s.period, s.carrier, count(DISTINCT s.ifa) AS reach
  FROM seg s JOIN gamers g ON g.period = s.period AND g.ifa = s.ifa
  GROUP BY 1, 2
)
SELECT p.period, c.carrier, coalesce(n.reach, 0) AS reach
FROM (SELECT DISTINCT period FROM activity) p CROSS JOIN carriers c
LEFT JOIN counts n ON n.period = p.period AND n.carrier = c.carrier
