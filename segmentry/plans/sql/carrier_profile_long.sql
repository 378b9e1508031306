-- Age, gender and price grade reach of every carrier's monthly segment, stacked.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), d AS (
  SELECT DISTINCT period, ifa, attribute, prediction AS value
  FROM demographics WHERE attribute IN ('age', 'gender') AND ifa IS NOT NULL
), attrs AS (
  SELECT s.*, x.attribute FROM seg s, (SELECT unnest(['age', 'gender']) AS attribute) x
), g AS (
  SELECT DISTINCT period, ifa,
    CASE device.pricegrade WHEN '1' THEN 'high' WHEN '2' THEN 'mid' WHEN '3' THEN 'low'
         ELSE 'unknown' END AS value
  FROM activity WHERE ifa IS NOT NULL
)
SELECT a.carrier, a.period, a.attribute, d.value, count(DISTINCT a.ifa) AS reach
FROM attrs a LEFT JOIN d ON a.period = d.period AND a.ifa = d.ifa AND a.attribute = d.attribute
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT s.carrier, s.period, 'grade', g.value, count(DISTINCT s.ifa)
FROM seg s JOIN g ON s.period = g.period AND s.ifa = g.ifa
GROUP BY 1, 2, 3, 4
