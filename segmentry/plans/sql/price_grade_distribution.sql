-- Distinct devices per recoded handset price grade in each carrier's monthly segment.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), g AS (
  SELECT DISTINCT period, ifa,
    CASE device.pricegrade WHEN '1' THEN 'high' WHEN '2' THEN 'mid' WHEN '3' THEN 'low'
         ELSE 'unknown' END AS grade
  FROM activity WHERE ifa IS NOT NULL
)
SELECT s.carrier, s.period, g.grade, count(DISTINCT s.ifa) AS reach
FROM seg s JOIN g ON s.period = g.period AND s.ifa = g.ifa
GROUP BY 1, 2, 3
