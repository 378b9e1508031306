-- Never-users of the focal carrier among competitors' churners, and its lapsed users.
WITH lists AS (SELECT DISTINCT ifa, carrier FROM churn_list WHERE ifa IS NOT NULL),
conn AS (
  SELECT a.ifa, a.period, e.req_carrier_name AS name, e.mm_con_type_desc AS kind
  FROM activity a, unnest(a.connection) AS u(e)
),
early AS (SELECT * FROM conn WHERE period BETWEEN '202101' AND '202105'),
visitors AS (
  SELECT a.ifa FROM activity a, unnest(a.gps) AS u(g)
  WHERE a.period BETWEEN '202101' AND '202105' AND g.city = 'Alderport' AND a.ifa IS NOT NULL
)
SELECT 'never_user' AS target_list, ifa, carrier FROM lists
WHERE carrier IN ('kestrel', 'orbita', 'lumen')
  AND ifa IN (SELECT ifa FROM early WHERE kind = 'Cellular' AND ifa IS NOT NULL)
  AND ifa IN (SELECT ifa FROM early WHERE name NOT IN ('Nimbus/Tel', 'NaN') AND ifa IS NOT NULL)
  AND ifa IN (SELECT ifa FROM visitors)
  AND ifa NOT IN (SELECT ifa FROM early WHERE name = 'Nimbus/Tel' AND ifa IS NOT NULL)
UNION ALL
SELECT 'lapsed', ifa, carrier FROM lists
WHERE carrier = 'nimbus'
  AND ifa IN (SELECT ifa FROM conn WHERE name = 'Nimbus/Tel' AND ifa IS NOT NULL
              AND period BETWEEN '202101' AND '202109')
  AND ifa NOT IN (SELECT ifa FROM conn WHERE name = 'Nimbus/Tel' AND ifa IS NOT NULL
                  AND period BETWEEN '202110' AND '202112')
