-- Distinct devices per area and listed handset name, December 2021; empty areas as (area, NULL, 0).
WITH cells AS (SELECT DISTINCT area, geohash FROM geo_area WHERE area IS NOT NULL AND geohash IS NOT NULL),
q AS (
  SELECT c.area, a.device_name, a.ifa
  FROM affluence a JOIN cells c ON c.geohash = a.geohash
  WHERE a.period = '202112' AND (a.device_name LIKE 'Zentri %' OR a.device_name LIKE 'Pexa %')
)
SELECT area, device_name, count(DISTINCT ifa) AS reach FROM q GROUP BY 1, 2
UNION ALL
SELECT DISTINCT area, CAST(NULL AS VARCHAR), 0 FROM cells WHERE area NOT IN (SELECT area FROM q)
