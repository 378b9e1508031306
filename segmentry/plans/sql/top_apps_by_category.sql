-- Top 20 apps inside each category ranked 2 to 6 in each carrier's monthly segment.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), names AS (
  SELECT m.bundle, l.app_l1_name, l.app_l2_name
  FROM app_master m JOIN app_level l ON m.app_level_id = l.app_level_id
), rec AS (
  SELECT a.period, a.ifa, e.asn, e.brq_count, n.app_l1_name, n.app_l2_name
  FROM activity a, unnest(a.app) AS u(e)
  JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL
), cats AS (
  SELECT s.carrier, s.period, r.app_l1_name AS category, count(DISTINCT s.ifa) AS reach
  FROM seg s JOIN rec r ON s.period = r.period AND s.ifa = r.ifa
  WHERE r.app_l1_name IS NOT NULL AND r.app_l1_name <> 'null'
  GROUP BY 1, 2, 3
), chosen AS (
  SELECT carrier, period, category, rn AS category_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY carrier, period
                                 ORDER BY reach DESC, category ASC NULLS LAST) AS rn
    FROM cats)
  WHERE rn BETWEEN 2 AND 6
), apps AS (
  SELECT c.carrier, c.period, c.category, c.category_rank, r.asn,
         count(DISTINCT s.ifa) AS reach
  FROM chosen c
  JOIN seg s ON s.carrier = c.carrier AND s.period = c.period
  JOIN rec r ON r.period = s.period AND r.ifa = s.ifa
            AND (r.app_l1_name = c.category OR r.app_l2_name = c.category)
  WHERE r.asn IS NOT NULL AND r.asn <> 'null'
  GROUP BY 1, 2, 3, 4, 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY carrier, period, category
                               ORDER BY reach DESC, asn ASC NULLS LAST) AS rank
  FROM apps
)
SELECT carrier, period, category, CAST(category_rank AS INTEGER) AS category_rank, asn, reach,
       CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 20
