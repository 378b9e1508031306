-- Distinct devices per predicted age in each carrier's monthly segment; unknown under NULL.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), d AS (
  SELECT DISTINCT period, ifa, prediction AS age
  FROM demographics WHERE attribute = 'age' AND ifa IS NOT NULL
)
SELECT s.carrier, s.period, d.age, count(DISTINCT s.ifa) AS reach
FROM seg s LEFT JOIN d ON s.period = d.period AND s.ifa = d.ifa
GROUP BY 1, 2, 3
