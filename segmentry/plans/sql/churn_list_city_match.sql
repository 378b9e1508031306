-- Churn-list pairs flagged when the device was seen in Alderport, 202101-202103.
WITH v AS (
  SELECT DISTINCT a.ifa FROM activity a, unnest(a.gps) AS u(g)
  WHERE a.period BETWEEN '202101' AND '202103' AND g.city = 'Alderport'
)
SELECT DISTINCT l.ifa, l.carrier, l.ifa IN (SELECT ifa FROM v WHERE ifa IS NOT NULL) AS in_city
FROM churn_list l WHERE l.ifa IS NOT NULL
