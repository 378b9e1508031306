-- Gamers who used Kestrel/Link and live in Alderport, December 2021.
WITH names AS (
  SELECT m.bundle, l.app_l1_name, ls.lifestage_name
  FROM app_master m
  LEFT JOIN app_level l ON m.app_level_id = l.app_level_id
  LEFT JOIN app_lifestage ls ON m.app_lifestage_id = ls.app_lifestage_id
)
SELECT DISTINCT a.ifa
FROM activity a, unnest(a.app) AS u(e) JOIN names n ON n.bundle = e.bundle
WHERE a.period = '202112' AND a.ifa IS NOT NULL AND n.app_l1_name = 'Games'
INTERSECT
SELECT a.ifa FROM activity a, unnest(a.connection) AS u(c)
WHERE a.period = '202112' AND a.ifa IS NOT NULL AND c.req_carrier_name = 'Kestrel/Link'
INTERSECT
SELECT ifa FROM home_location
WHERE period = '202112' AND ifa IS NOT NULL AND home_district = 'Alderport'
