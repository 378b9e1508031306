-- Devices seen in Alderport, per month.
SELECT DISTINCT a.period, a.ifa FROM activity a, unnest(a.gps) AS u(g)
WHERE a.ifa IS NOT NULL AND g.city = 'Alderport'
