-- Focal churners with recent other carriers (given recent cellular use) and a lapsed flag.
WITH listed AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL AND carrier = 'nimbus'),
recs AS (
  SELECT a.ifa, a.period, c.req_carrier_name AS name, c.mm_con_type_desc AS kind
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL AND a.period BETWEEN '202101' AND '202112'
), cell AS (
  SELECT DISTINCT ifa FROM recs WHERE period >= '202110' AND kind = 'Cellular'
), others AS (
  SELECT DISTINCT r.ifa, r.name AS other_carrier FROM recs r JOIN cell USING (ifa)
  WHERE r.period >= '202110' AND r.name IS NOT NULL AND r.name NOT IN ('Nimbus/Tel', 'NaN')
), focal AS (
  SELECT ifa,
    bool_or(period <= '202109' AND name = 'Nimbus/Tel') AS earlier,
    bool_or(period >= '202110' AND name = 'Nimbus/Tel') AS recent
  FROM recs GROUP BY ifa
)
SELECT l.ifa, o.other_carrier,
       coalesce(f.earlier AND NOT f.recent, false) AS lapsed
FROM listed l LEFT JOIN others o ON o.ifa = l.ifa LEFT JOIN focal f ON f.ifa = l.ifa
