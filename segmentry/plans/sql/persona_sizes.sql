-- Joined row pairs and distinct devices of two personas, December 2021.
WITH adults AS (
  SELECT ifa FROM demographics WHERE period = '202112' AND attribute = 'age'
    AND prediction IN ('18-24', '25-34', '35-49') AND ifa IS NOT NULL
), female AS (
  SELECT ifa FROM demographics WHERE period = '202112' AND attribute = 'gender'
    AND prediction = 'F' AND ifa IS NOT NULL
), low AS (
  SELECT ifa FROM affluence WHERE period = '202112' AND final_affluence = 'Low' AND ifa IS NOT NULL
)
SELECT 'low_18_49' AS persona, count(a.ifa) AS n_rows, count(DISTINCT a.ifa) AS reach
FROM low l JOIN adults a ON a.ifa = l.ifa
UNION ALL
SELECT 'female_18_49', count(a.ifa), count(DISTINCT a.ifa)
FROM female f JOIN adults a ON a.ifa = f.ifa
