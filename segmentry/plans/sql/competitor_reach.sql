-- Reach of each competing carrier among Alderport cellular devices, 202110-202112 pooled.
WITH win AS (
  SELECT * FROM activity WHERE ifa IS NOT NULL AND period BETWEEN '202110' AND '202112'
), cell AS (
  SELECT DISTINCT a.ifa FROM win a, unnest(a.connection) AS u(c)
  WHERE c.mm_con_type_desc = 'Cellular'
), others AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.ifa FROM win a, unnest(a.connection) AS u(c)
  WHERE c.req_carrier_name IS NOT NULL AND c.req_carrier_name NOT IN ('Nimbus/Tel', 'NaN')
), city AS (
  SELECT DISTINCT a.ifa FROM win a, unnest(a.gps) AS u(g) WHERE g.city = 'Alderport'
)
SELECT o.carrier, count(DISTINCT o.ifa) AS reach
FROM others o JOIN cell USING (ifa) JOIN city USING (ifa)
GROUP BY 1
