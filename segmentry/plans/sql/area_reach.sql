-- Distinct devices per named area of cells in December 2021, empty areas included.
WITH areas AS (SELECT DISTINCT area FROM geo_area WHERE area IS NOT NULL),
cells AS (SELECT DISTINCT area, geohash FROM geo_area WHERE area IS NOT NULL AND geohash IS NOT NULL)
SELECT r.area, count(DISTINCT a.ifa) AS reach
FROM areas r
LEFT JOIN cells c ON c.area = r.area
LEFT JOIN affluence a ON a.geohash = c.geohash AND a.period = '202112'
GROUP BY 1
