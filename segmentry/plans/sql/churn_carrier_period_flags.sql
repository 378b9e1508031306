-- Yes/No per churner for the nimbus token in 202101-202107 and in 202001-202012.
WITH targets AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL),
tok AS (
  SELECT DISTINCT a.ifa, a.period,
    nullif(nullif(trim(split_part(lower(r.req_carrier_name), '/', 1)), ''), 'nan') AS token
  FROM connections a, unnest(a.req_connection) AS u(r)
  WHERE a.ifa IS NOT NULL
)
SELECT t.ifa,
  CASE WHEN EXISTS (SELECT 1 FROM tok x WHERE x.ifa = t.ifa AND x.token = 'nimbus'
                    AND x.period BETWEEN '202101' AND '202107') THEN 'Yes' ELSE 'No' END
    AS focal_2021,
  CASE WHEN EXISTS (SELECT 1 FROM tok x WHERE x.ifa = t.ifa AND x.token = 'nimbus'
                    AND x.period BETWEEN '202001' AND '202012') THEN 'Yes' ELSE 'No' END
    AS focal_2020
FROM targets t
