-- List rows and members seen / not seen on the focal carrier per list and month.
WITH focal AS (
  SELECT DISTINCT a.period, a.ifa FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND c.req_carrier_name = 'Nimbus/Tel'
    AND a.period IN ('202101', '202102')
), rows AS (
  SELECT l.district, l.ifa, p.period FROM campaign_list l,
    (SELECT unnest(['202101', '202102']) AS period) p
  WHERE l.district IS NOT NULL
), marked AS (
  SELECT r.*, (f.ifa IS NOT NULL) AS seen
  FROM rows r LEFT JOIN focal f ON f.period = r.period AND f.ifa = r.ifa
), frame AS (
  SELECT d.district, p.period, s.seen
  FROM (SELECT DISTINCT district FROM campaign_list WHERE district IS NOT NULL) d,
       (SELECT unnest(['202101', '202102']) AS period) p,
       (SELECT unnest([true, false]) AS seen) s
), counts AS (
  SELECT district, period, seen, count(*) AS n_rows, count(DISTINCT ifa) AS reach
  FROM marked GROUP BY 1, 2, 3
)
SELECT f.district, f.period, f.seen, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.reach, 0) AS reach
FROM frame f LEFT JOIN counts c
  ON c.district = f.district AND c.period = f.period AND c.seen = f.seen
