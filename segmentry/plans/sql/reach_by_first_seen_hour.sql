-- Distinct devices per hour of day of an app record's first sight, per snapshot month.
SELECT a.period, CAST(hour(e.first_seen) AS INTEGER) AS hour, count(DISTINCT a.ifa) AS reach
FROM activity a, unnest(a.app) AS u(e)
GROUP BY 1, 2
