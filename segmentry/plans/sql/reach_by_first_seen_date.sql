-- Distinct devices per calendar date of an app record's first sight, per snapshot month.
SELECT a.period, CAST(e.first_seen AS DATE) AS first_seen_date, count(DISTINCT a.ifa) AS reach
FROM activity a, unnest(a.app) AS u(e)
GROUP BY 1, 2
