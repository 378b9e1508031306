-- Distinct connection records per carrier not containing 'Nimbus', 202108-202112 pooled.
WITH recs AS (
  SELECT DISTINCT a.ifa, c.req_carrier_name, c.mm_con_type_desc, c.req_con_type
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.period BETWEEN '202108' AND '202112'
    AND c.req_carrier_name IS NOT NULL AND c.req_carrier_name NOT LIKE '%Nimbus%'
)
SELECT req_carrier_name, count(*) AS n_records FROM recs GROUP BY 1
