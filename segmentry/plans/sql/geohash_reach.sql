-- Distinct devices per geofence cell in December 2021, empty cells included.
WITH cells AS (SELECT DISTINCT geohash FROM geo_area WHERE geohash IS NOT NULL)
SELECT c.geohash, count(DISTINCT a.ifa) AS reach
FROM cells c LEFT JOIN affluence a ON a.geohash = c.geohash AND a.period = '202112'
GROUP BY 1
