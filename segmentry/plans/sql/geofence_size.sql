-- Matched cell-device pairs (each empty cell once) and distinct devices, December 2021.
WITH cells AS (SELECT DISTINCT geohash FROM geo_area WHERE geohash IS NOT NULL),
pairs AS (
  SELECT DISTINCT c.geohash, a.ifa
  FROM cells c LEFT JOIN affluence a
    ON a.geohash = c.geohash AND a.period = '202112' AND a.ifa IS NOT NULL
)
SELECT count(*) AS n_rows, count(DISTINCT ifa) AS reach FROM pairs
