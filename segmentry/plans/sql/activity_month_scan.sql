-- Country QZ's activity snapshot for 202106, as stored.
SELECT * FROM activity WHERE country = 'QZ' AND period = '202106'
