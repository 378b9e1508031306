-- Min, mean and max requests over churners' app records, December 2021.
WITH targets AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL),
usage AS (
  SELECT e.brq_count FROM activity a, unnest(a.app) AS u(e)
  WHERE a.period = '202112' AND a.ifa IN (SELECT ifa FROM targets)
)
SELECT min(brq_count) AS min_requests, avg(brq_count) AS avg_requests,
       max(brq_count) AS max_requests, count(brq_count) AS n_rows
FROM usage
