-- List members on the focal carrier in 202102 but not in 202101.
WITH focal AS (
  SELECT DISTINCT a.period, a.ifa FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND c.req_carrier_name = 'Nimbus/Tel'
    AND a.period IN ('202101', '202102')
)
SELECT DISTINCT district, ifa FROM campaign_list
WHERE district IS NOT NULL AND ifa IS NOT NULL
  AND ifa IN (SELECT ifa FROM focal WHERE period = '202102')
  AND ifa NOT IN (SELECT ifa FROM focal WHERE period = '202101')
