-- Top 20 app categories by distinct devices in each carrier's monthly segment.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), names AS (
  SELECT m.bundle, l.app_l1_name
  FROM app_master m JOIN app_level l ON m.app_level_id = l.app_level_id
), used AS (
  SELECT DISTINCT a.period, a.ifa, n.app_l1_name
  FROM activity a, unnest(a.app) AS u(e)
  JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL AND n.app_l1_name IS NOT NULL AND n.app_l1_name <> 'null'
), counts AS (
  SELECT s.carrier, s.period, u.app_l1_name, count(DISTINCT s.ifa) AS reach
  FROM seg s JOIN used u ON s.period = u.period AND s.ifa = u.ifa
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY carrier, period
                               ORDER BY reach DESC, app_l1_name ASC NULLS LAST) AS rank
  FROM counts
)
SELECT carrier, period, app_l1_name, reach, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 20
