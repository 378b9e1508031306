-- Distinct devices per app life stage in each carrier's monthly segment.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), names AS (
  SELECT m.bundle, l.lifestage_name
  FROM app_master m LEFT JOIN app_lifestage l ON m.app_lifestage_id = l.app_lifestage_id
), used AS (
  SELECT DISTINCT a.period, a.ifa, n.lifestage_name
  FROM activity a, unnest(a.app) AS u(e)
  LEFT JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL
)
SELECT s.carrier, s.period, u.lifestage_name, count(DISTINCT s.ifa) AS reach
FROM seg s JOIN used u ON s.period = u.period AND s.ifa = u.ifa
GROUP BY 1, 2, 3
