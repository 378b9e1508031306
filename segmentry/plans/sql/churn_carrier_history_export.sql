-- Sorted, comma-joined carrier tokens per churner for each month 202001-202107.
WITH targets AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL),
tok AS (
  SELECT DISTINCT a.ifa, a.period,
    nullif(nullif(trim(split_part(lower(r.req_carrier_name), '/', 1)), ''), 'nan') AS token
  FROM connections a, unnest(a.req_connection) AS u(r)
  WHERE a.ifa IS NOT NULL
)
SELECT t.ifa,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202001' AND x.token IS NOT NULL), '') AS m202001,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202002' AND x.token IS NOT NULL), '') AS m202002,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202003' AND x.token IS NOT NULL), '') AS m202003,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202004' AND x.token IS NOT NULL), '') AS m202004,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202005' AND x.token IS NOT NULL), '') AS m202005,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202006' AND x.token IS NOT NULL), '') AS m202006,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202007' AND x.token IS NOT NULL), '') AS m202007,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202008' AND x.token IS NOT NULL), '') AS m202008,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202009' AND x.token IS NOT NULL), '') AS m202009,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202010' AND x.token IS NOT NULL), '') AS m202010,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202011' AND x.token IS NOT NULL), '') AS m202011,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202012' AND x.token IS NOT NULL), '') AS m202012,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202101' AND x.token IS NOT NULL), '') AS m202101,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202102' AND x.token IS NOT NULL), '') AS m202102,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202103' AND x.token IS NOT NULL), '') AS m202103,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202104' AND x.token IS NOT NULL), '') AS m202104,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202105' AND x.token IS NOT NULL), '') AS m202105,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202106' AND x.token IS NOT NULL), '') AS m202106,
  coalesce((SELECT string_agg(token, ',' ORDER BY token) FROM tok x WHERE x.ifa = t.ifa AND x.period = '202107' AND x.token IS NOT NULL), '') AS m202107
FROM targets t
