-- Competitors' churners, strict when cellular, other-carrier, Alderport and never focal (202101-202105).
WITH recs AS (
  SELECT a.ifa, c.req_carrier_name AS name, c.mm_con_type_desc AS kind
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND a.period BETWEEN '202101' AND '202105'
), city AS (
  SELECT DISTINCT a.ifa FROM activity a, unnest(a.gps) AS u(g)
  WHERE a.ifa IS NOT NULL AND a.period BETWEEN '202101' AND '202105' AND g.city = 'Alderport'
), flags AS (
  SELECT ifa,
    bool_or(coalesce(kind = 'Cellular', false)) AS cell,
    bool_or(coalesce(name IS NOT NULL AND name NOT IN ('Nimbus/Tel', 'NaN'), false)) AS other,
    bool_or(coalesce(name = 'Nimbus/Tel', false)) AS focal
  FROM recs GROUP BY ifa
)
SELECT DISTINCT l.ifa, l.carrier,
  coalesce(f.cell AND f.other AND NOT f.focal AND l.ifa IN (SELECT ifa FROM city), false) AS strict
FROM churn_list l LEFT JOIN flags f ON f.ifa = l.ifa
WHERE l.ifa IS NOT NULL AND l.carrier IN ('kestrel', 'orbita', 'lumen')
