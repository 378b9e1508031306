-- Churners' app records in open request bands, December 2021.
WITH targets AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL),
usage AS (
  SELECT e.brq_count FROM activity a, unnest(a.app) AS u(e)
  WHERE a.period = '202112' AND a.ifa IN (SELECT ifa FROM targets)
)
SELECT
  count(*) FILTER (WHERE brq_count > 1 AND brq_count < 500) AS low_rows,
  count(*) FILTER (WHERE brq_count > 500 AND brq_count < 1000) AS mid_rows,
  count(*) FILTER (WHERE brq_count > 1000 AND brq_count < 192828) AS high_rows,
  count(*) FILTER (WHERE NOT coalesce((brq_count > 1 AND brq_count < 500)
                                   OR (brq_count > 500 AND brq_count < 1000)
                                   OR (brq_count > 1000 AND brq_count < 192828), false))
    AS other_rows
FROM usage
