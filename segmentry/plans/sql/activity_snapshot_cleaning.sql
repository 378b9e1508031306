-- Rows and devices per month and cleaning status, zeros included.
WITH equal_rows AS (
  SELECT ifa, period, count(*) AS n FROM activity
  GROUP BY ifa, app, connection, gps, device, country, period
),
labelled AS (
  SELECT period, ifa,
         CASE WHEN ifa IS NULL THEN 'no_id'
              WHEN ifa = '00000000-0000-0000-0000-000000000000' THEN 'shared_id' END AS bad, n
  FROM equal_rows
),
counted AS (
  SELECT period, ifa, coalesce(bad, 'accepted') AS status, if(bad IS NULL, 1, n) AS n FROM labelled
  UNION ALL
  SELECT period, ifa, 'repeat', n - 1 FROM labelled WHERE bad IS NULL AND n > 1
),
frame AS (
  SELECT DISTINCT period, s AS status
  FROM activity, unnest(['accepted', 'no_id', 'shared_id', 'repeat']) AS u(s)
)
SELECT period, status, coalesce(sum(n), 0)::BIGINT AS n_rows, count(DISTINCT ifa) AS devices
FROM frame LEFT JOIN counted USING (period, status) GROUP BY ALL
