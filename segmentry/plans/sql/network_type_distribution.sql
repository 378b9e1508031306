-- Gamers per network code each month; gamers without a code under NULL.
WITH names AS (
  SELECT m.bundle, l.app_l1_name
  FROM app_master m JOIN app_level l ON m.app_level_id = l.app_level_id
), gamers AS (
  SELECT DISTINCT a.period, a.ifa
  FROM activity a, unnest(a.app) AS u(e)
  JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL AND n.app_l1_name = 'Games'
), codes AS (
  SELECT DISTINCT a.period, a.ifa, c.req_con_type
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
)
SELECT g.period, c.req_con_type, count(DISTINCT g.ifa) AS reach
FROM gamers g LEFT JOIN codes c ON c.period = g.period AND c.ifa = g.ifa
GROUP BY 1, 2
