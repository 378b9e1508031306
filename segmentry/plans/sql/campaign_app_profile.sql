-- Top 20 apps of each campaign list and of its gained members, from 202101 app records.
WITH focal AS (
  SELECT DISTINCT a.period, a.ifa FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND c.req_carrier_name = 'Nimbus/Tel'
    AND a.period IN ('202101', '202102')
), members AS (
  SELECT DISTINCT district, ifa FROM campaign_list WHERE district IS NOT NULL AND ifa IS NOT NULL
), groups AS (
  SELECT district, 'list' AS member_group, ifa FROM members
  UNION ALL
  SELECT district, 'gained', ifa FROM members
  WHERE ifa IN (SELECT ifa FROM focal WHERE period = '202102')
    AND ifa NOT IN (SELECT ifa FROM focal WHERE period = '202101')
), used AS (
  SELECT DISTINCT a.ifa, e.asn FROM activity a, unnest(a.app) AS u(e)
  WHERE a.period = '202101' AND a.ifa IS NOT NULL AND e.asn IS NOT NULL AND e.asn <> 'null'
), counts AS (
  SELECT g.district, g.member_group, u.asn, count(DISTINCT g.ifa) AS reach
  FROM groups g JOIN used u ON u.ifa = g.ifa GROUP BY 1, 2, 3
)
SELECT district, member_group, asn, reach, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY district, member_group
                               ORDER BY reach DESC, asn ASC NULLS LAST) AS rank FROM counts)
WHERE rank <= 20
