-- Devices with a game app, per month.
WITH names AS (
  SELECT m.bundle, l.app_l1_name, ls.lifestage_name
  FROM app_master m
  LEFT JOIN app_level l ON m.app_level_id = l.app_level_id
  LEFT JOIN app_lifestage ls ON m.app_lifestage_id = ls.app_lifestage_id
)
SELECT DISTINCT a.period, a.ifa
FROM activity a, unnest(a.app) AS u(e) JOIN names n ON n.bundle = e.bundle
WHERE a.ifa IS NOT NULL AND n.app_l1_name = 'Games'
