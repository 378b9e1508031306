-- Every combination of city, carrier, connection type and code per Alderport visitor, 202103.
WITH act AS (
  SELECT * FROM activity WHERE period = '202103' AND ifa IS NOT NULL
), members AS (
  SELECT DISTINCT a.ifa FROM act a, unnest(a.gps) AS u(g) WHERE g.city = 'Alderport'
), cities AS (
  SELECT DISTINCT a.ifa, g.city FROM act a, unnest(a.gps) AS u(g)
), conns AS (
  SELECT a.ifa, c.req_carrier_name, c.mm_con_type_desc, c.req_con_type
  FROM act a, unnest(a.connection) AS u(c)
), carriers AS (SELECT DISTINCT ifa, req_carrier_name FROM conns),
   types AS (SELECT DISTINCT ifa, mm_con_type_desc FROM conns),
   codes AS (SELECT DISTINCT ifa, req_con_type FROM conns)
SELECT DISTINCT m.ifa, ci.city, ca.req_carrier_name, ty.mm_con_type_desc, co.req_con_type
FROM members m
LEFT JOIN cities ci ON ci.ifa = m.ifa
LEFT JOIN carriers ca ON ca.ifa = m.ifa
LEFT JOIN types ty ON ty.ifa = m.ifa
LEFT JOIN codes co ON co.ifa = m.ifa
