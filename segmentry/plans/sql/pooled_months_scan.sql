-- Country QZ's activity for 202107-202109 pooled, without the month.
SELECT * EXCLUDE (period) FROM activity
WHERE country = 'QZ' AND period IN ('202107', '202108', '202109')
