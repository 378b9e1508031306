-- Gamers of December 2020 to February 2021 as one pool, by each measure.
WITH quarter AS (
  SELECT * FROM activity WHERE period IN ('202012', '202101', '202102') AND ifa IS NOT NULL
),
usage AS (
  SELECT q.ifa, l.app_l1_name AS l1, l.app_l2_name AS l2, s.lifestage_name AS stage
  FROM (SELECT ifa, unnest(app) AS e FROM quarter) q
  LEFT JOIN app_master m ON m.bundle = q.e.bundle
  LEFT JOIN app_level l ON l.app_level_id = m.app_level_id
  LEFT JOIN app_lifestage s ON s.app_lifestage_id = m.app_lifestage_id
),
gamers AS (SELECT DISTINCT ifa FROM usage WHERE l1 = 'Games'),
shown AS (
  SELECT ifa, 'gamers' AS measure, NULL::VARCHAR AS value, NULL::VARCHAR AS detail FROM gamers
  UNION ALL
  SELECT g.ifa, a, d.label, NULL FROM gamers g CROSS JOIN unnest(['age', 'gender']) AS u(a)
  LEFT JOIN demographics d ON d.ifa = g.ifa AND d.attribute = a AND d.period = '202101'
  UNION ALL SELECT ifa, 'lifestage', stage, NULL FROM usage
  UNION ALL SELECT ifa, 'genre', l2, NULL FROM usage WHERE l1 = 'Games'
  UNION ALL SELECT ifa, 'manufacturer', device.device_manufacturer, NULL FROM quarter
  UNION ALL SELECT ifa, 'model', device.device_model, NULL FROM quarter
  UNION ALL SELECT ifa, 'release_year', device.device_year_of_release, NULL FROM quarter
  UNION ALL
  SELECT ifa, 'manufacturer_model', device.device_manufacturer, device.device_model FROM quarter
)
SELECT measure, value, detail, count(DISTINCT ifa) AS reach,
       count(DISTINCT ifa) / (SELECT count(*) FROM gamers) AS share
FROM shown WHERE ifa IN (SELECT ifa FROM gamers) GROUP BY ALL
