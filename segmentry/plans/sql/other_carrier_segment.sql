-- Devices seen on a non-focal carrier in 202101-202107, flagged when never on the focal one.
WITH recs AS (
  SELECT a.ifa, c.req_carrier_name AS name
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND a.period BETWEEN '202101' AND '202107'
)
SELECT ifa, NOT bool_or(coalesce(name = 'Nimbus/Tel', false)) AS never_focal
FROM recs GROUP BY ifa
HAVING bool_or(coalesce(name IS NOT NULL AND name <> 'NaN' AND name <> 'Nimbus/Tel', false))
