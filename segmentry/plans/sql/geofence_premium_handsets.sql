-- Handset names by distinct devices among handsets priced 550+ inside geofence cells.
WITH cells AS (SELECT DISTINCT geohash FROM geo_area WHERE geohash IS NOT NULL),
q AS (
  SELECT a.* FROM affluence a
  WHERE a.period = '202112' AND a.price >= 550 AND a.geohash IN (SELECT geohash FROM cells)
), joined AS (
  SELECT q.device_name, q.ifa FROM cells c LEFT JOIN q ON q.geohash = c.geohash
), counts AS (
  SELECT device_name, count(DISTINCT ifa) AS reach FROM joined GROUP BY 1
)
SELECT device_name, reach,
  CAST(row_number() OVER (ORDER BY reach DESC, device_name ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
