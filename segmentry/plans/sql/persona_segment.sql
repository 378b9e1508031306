-- Members of the low-affluence 18-49 and female 18-49 personas, December 2021.
WITH adults AS (
  SELECT ifa FROM demographics WHERE period = '202112' AND attribute = 'age'
    AND prediction IN ('18-24', '25-34', '35-49') AND ifa IS NOT NULL
), female AS (
  SELECT ifa FROM demographics WHERE period = '202112' AND attribute = 'gender'
    AND prediction = 'F' AND ifa IS NOT NULL
), low AS (
  SELECT ifa FROM affluence WHERE period = '202112' AND final_affluence = 'Low' AND ifa IS NOT NULL
)
SELECT 'low_18_49' AS persona, ifa FROM (SELECT ifa FROM low INTERSECT SELECT ifa FROM adults)
UNION ALL
SELECT 'female_18_49', ifa FROM (SELECT ifa FROM female INTERSECT SELECT ifa FROM adults)
