-- Age-band members from predictions pooled over 202106-202112.
SELECT DISTINCT prediction AS band, ifa FROM demographics
WHERE attribute = 'age' AND ifa IS NOT NULL AND period BETWEEN '202106' AND '202112'
  AND prediction IN ('18-24', '25-34', '35-49', '50+')
