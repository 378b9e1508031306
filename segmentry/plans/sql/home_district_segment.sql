-- Devices whose home district equals or contains Veyrane, 202107-202112 pooled.
SELECT DISTINCT 'equals' AS match_kind, ifa FROM home_location
WHERE ifa IS NOT NULL AND period BETWEEN '202107' AND '202112' AND home_district = 'Veyrane'
UNION ALL
SELECT DISTINCT 'contains', ifa FROM home_location
WHERE ifa IS NOT NULL AND period BETWEEN '202107' AND '202112'
  AND contains(home_district, 'Veyrane')
