-- Top handset names per predicted age band (June to December 2021) and overlapping price tier of December 2021.
WITH members AS (
  SELECT DISTINCT prediction AS band, ifa FROM demographics
  WHERE attribute = 'age' AND ifa IS NOT NULL AND period BETWEEN '202106' AND '202112'
    AND prediction IN ('18-24', '25-34', '35-49', '50+')
), tiers AS (
  SELECT unnest(['t1', 't2', 't3', 't4']) AS tier
), aff AS (
  SELECT ifa, device_name, price FROM affluence WHERE period = '202112' AND ifa IS NOT NULL
), inside AS (
  SELECT ifa, device_name, 't1' AS tier FROM aff WHERE price >= 750
  UNION ALL SELECT ifa, device_name, 't2' FROM aff WHERE price >= 500 AND price <= 750
  UNION ALL SELECT ifa, device_name, 't3' FROM aff WHERE price >= 350 AND price <= 500
  UNION ALL SELECT ifa, device_name, 't4' FROM aff WHERE price <= 350
), counts AS (
  SELECT m.band, t.tier, i.device_name, count(DISTINCT m.ifa) AS reach
  FROM members m CROSS JOIN tiers t
  LEFT JOIN inside i ON i.ifa = m.ifa AND i.tier = t.tier
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY band, tier
                               ORDER BY reach DESC, device_name ASC NULLS LAST) AS rank
  FROM counts
)
SELECT band, tier, device_name, reach, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= CASE WHEN tier = 't1' THEN 10 ELSE 6 END
