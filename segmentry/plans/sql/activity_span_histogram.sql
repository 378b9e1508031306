-- Gamers per rounded first-to-last-seen span of an app record; the 25 longest spans per month.
WITH names AS (
  SELECT m.bundle, l.app_l1_name
  FROM app_master m JOIN app_level l ON m.app_level_id = l.app_level_id
), gamers AS (
  SELECT DISTINCT a.period, a.ifa
  FROM activity a, unnest(a.app) AS u(e)
  JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL AND n.app_l1_name = 'Games'
), spans AS (
  SELECT DISTINCT a.period, a.ifa,
         round((epoch(e.last_seen) - epoch(e.first_seen)) / 3600.0) AS span_hours
  FROM activity a, unnest(a.app) AS u(e)
  WHERE a.ifa IS NOT NULL AND e.first_seen IS NOT NULL AND e.last_seen IS NOT NULL
), counts AS (
  SELECT s.period, s.span_hours, count(DISTINCT s.ifa) AS reach
  FROM spans s JOIN gamers g ON g.period = s.period AND g.ifa = s.ifa
  GROUP BY 1, 2
)
SELECT period, span_hours, reach FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY span_hours DESC) AS rn FROM counts)
WHERE rn <= 25
