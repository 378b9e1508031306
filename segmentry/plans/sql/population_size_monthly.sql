-- Rows, distinct devices and app-active devices per country and month.
SELECT country, period, count(*) AS n_rows, count(DISTINCT ifa) AS reach,
       count(DISTINCT CASE WHEN len(app) > 0 THEN ifa END) AS active_reach
FROM activity
GROUP BY 1, 2
