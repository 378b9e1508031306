WITH used AS (
  SELECT DISTINCT period, ifa, app.asn AS app FROM (SELECT period, ifa, unnest(app) AS app FROM activity)
  WHERE ifa <> '00000000-0000-0000-0000-000000000000' AND app.asn <> 'null'),
everyone AS (SELECT period, count(DISTINCT ifa) AS n FROM used GROUP BY period),
users AS (SELECT period, app, count(*) AS n FROM used GROUP BY period, app),
pairs AS (
  SELECT a.period, a.app AS app_a, b.app AS app_b, count(*) AS devices
  FROM used a JOIN used b ON a.period = b.period AND a.ifa = b.ifa AND a.app < b.app GROUP BY ALL)
SELECT p.period, app_a, app_b, devices, a.n AS a_devices, b.n AS b_devices, devices::DOUBLE * e.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN everyone e ON e.period = p.period
JOIN users a ON a.period = p.period AND a.app = app_a JOIN users b ON b.period = p.period AND b.app = app_b
WHERE devices * 100 >= e.n
