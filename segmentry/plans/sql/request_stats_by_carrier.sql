-- Request statistics of listed devices per list spelling and month.
WITH lists AS (SELECT DISTINCT carrier, ifa FROM churn_list),
usage AS (
  SELECT l.carrier, a.period, a.ifa, e.brq_count AS b
  FROM activity a JOIN lists l ON l.ifa = a.ifa, unnest(a.app) AS u(e)
),
frame AS (
  SELECT * FROM (SELECT DISTINCT carrier FROM churn_list), (SELECT DISTINCT period FROM activity)
)
SELECT f.carrier, f.period, count(DISTINCT u.ifa) AS devices, count(u.ifa) AS usage_rows,
       min(b) AS min_requests, avg(b) AS avg_requests, max(b) AS max_requests,
       count(*) FILTER (b > 1 AND b < 500) AS low_rows,
       count(*) FILTER (b > 500 AND b < 1000) AS mid_rows,
       count(*) FILTER (b > 1000 AND b < 192828) AS high_rows,
       count(u.ifa) - count(*) FILTER ((b > 1 AND b < 500) OR (b > 500 AND b < 1000)
                                       OR (b > 1000 AND b < 192828)) AS other_rows
FROM frame f LEFT JOIN usage u ON u.period = f.period AND u.carrier IS NOT DISTINCT FROM f.carrier
GROUP BY ALL
