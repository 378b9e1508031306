-- Every app record of every activity row with its taxonomy names.
WITH names AS (
  SELECT m.bundle, l.app_l1_name, l.app_l2_name, l.app_l3_name, s.lifestage_name
  FROM app_master m
  LEFT JOIN app_level l ON l.app_level_id = m.app_level_id
  LEFT JOIN app_lifestage s ON s.app_lifestage_id = m.app_lifestage_id
)
SELECT a.ifa, a.country, a.period, e.bundle, e.asn, e.brq_count, e.first_seen, e.last_seen,
       n.app_l1_name, n.app_l2_name, n.app_l3_name, n.lifestage_name
FROM activity a, unnest(a.app) AS u(e)
LEFT JOIN names n ON n.bundle = e.bundle
