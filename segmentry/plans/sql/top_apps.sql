-- Top 20 app display names by distinct devices in each carrier's monthly segment.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), used AS (
  SELECT DISTINCT a.period, a.ifa, e.asn
  FROM activity a, unnest(a.app) AS u(e)
  WHERE a.ifa IS NOT NULL AND e.asn IS NOT NULL AND e.asn <> 'null'
), counts AS (
  SELECT s.carrier, s.period, u.asn, count(DISTINCT s.ifa) AS reach
  FROM seg s JOIN used u ON s.period = u.period AND s.ifa = u.ifa
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY carrier, period
                               ORDER BY reach DESC, asn ASC NULLS LAST) AS rank
  FROM counts
)
SELECT carrier, period, asn, reach, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 20
