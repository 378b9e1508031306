-- Devices at each step of the churn-target funnel: listed, other carrier, Alderport resident.
WITH listed AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL),
other_recent AS (
  SELECT DISTINCT a.ifa FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND a.period BETWEEN '202108' AND '202112'
    AND c.req_carrier_name IS NOT NULL AND NOT contains(c.req_carrier_name, 'Nimbus')
), other_earlier AS (
  SELECT DISTINCT a.ifa FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND a.period BETWEEN '202101' AND '202107'
    AND c.req_carrier_name IS NOT NULL AND NOT contains(c.req_carrier_name, 'Nimbus')
), home_recent AS (
  SELECT DISTINCT ifa FROM home_location WHERE ifa IS NOT NULL
    AND period BETWEEN '202108' AND '202112' AND contains(home_district, 'Alderport')
), home_earlier AS (
  SELECT DISTINCT ifa FROM home_location WHERE ifa IS NOT NULL
    AND period BETWEEN '202101' AND '202107' AND contains(home_district, 'Alderport')
), recent_targets AS (SELECT ifa FROM listed INTERSECT SELECT ifa FROM other_recent INTERSECT SELECT ifa FROM home_recent),
   earlier_targets AS (SELECT ifa FROM listed INTERSECT SELECT ifa FROM other_earlier INTERSECT SELECT ifa FROM home_earlier)
SELECT 1 AS step, (SELECT count(*) FROM listed) AS devices
UNION ALL SELECT 2, (SELECT count(*) FROM (SELECT ifa FROM listed INTERSECT SELECT ifa FROM other_recent))
UNION ALL SELECT 3, (SELECT count(*) FROM recent_targets)
UNION ALL SELECT 4, (SELECT count(*) FROM earlier_targets)
UNION ALL SELECT 5, (SELECT count(*) FROM (SELECT ifa FROM recent_targets INTERSECT SELECT ifa FROM earlier_targets))
