-- Country QZ's daily snapshots from 20211101 to 20211130.
SELECT * FROM daily_activity
WHERE country = 'QZ' AND period BETWEEN '20211101' AND '20211130'
