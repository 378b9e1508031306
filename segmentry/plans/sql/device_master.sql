WITH facts AS (
  SELECT ifa, period, 'carrier' AS trait, c.req_carrier_name AS value FROM (SELECT ifa, period, unnest(connection) AS c FROM activity)
  UNION ALL SELECT ifa, period, 'handset', device.device_name FROM activity
  UNION ALL SELECT ifa, period, 'affluence', final_affluence FROM affluence
  UNION ALL SELECT ifa, period, 'home_district', home_district FROM home_location
  UNION ALL SELECT ifa, period, attribute || '_label', label FROM demographics
  UNION ALL SELECT ifa, period, attribute || '_prediction', prediction FROM demographics),
spans AS (
  SELECT ifa, min(period) AS first_period, max(period) AS last_period FROM facts
  WHERE ifa <> '00000000-0000-0000-0000-000000000000' GROUP BY ifa),
ranked AS (
  SELECT ifa, trait, value, row_number() OVER (PARTITION BY ifa, trait ORDER BY period DESC, count(*) DESC, value) AS place
  FROM facts WHERE value NOT IN ('', 'null', 'NaN', '{}') GROUP BY ifa, trait, period, value),
best AS (
  SELECT ifa, max(value) FILTER (trait = 'carrier') AS carrier, max(value) FILTER (trait = 'handset') AS handset,
    max(value) FILTER (trait = 'home_district') AS home_district, max(value) FILTER (trait = 'affluence') AS affluence,
    coalesce(max(value) FILTER (trait = 'age_label'), max(value) FILTER (trait = 'age_prediction')) AS age,
    coalesce(max(value) FILTER (trait = 'gender_label'), max(value) FILTER (trait = 'gender_prediction')) AS gender
  FROM ranked WHERE place = 1 GROUP BY ifa)
SELECT ifa, first_period, last_period, carrier, handset, home_district, affluence, age, gender
FROM spans LEFT JOIN best USING (ifa)
