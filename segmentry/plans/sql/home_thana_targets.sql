-- Churn-list devices per home thana within Alderport (202110-202112); others under NULL.
WITH targets AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL),
homes AS (
  SELECT DISTINCT ifa, home_thana FROM home_location
  WHERE period BETWEEN '202110' AND '202112' AND home_district = 'Alderport'
), counts AS (
  SELECT h.home_thana, count(DISTINCT t.ifa) AS reach
  FROM targets t LEFT JOIN homes h ON h.ifa = t.ifa GROUP BY 1
)
SELECT home_thana, reach,
  CAST(row_number() OVER (ORDER BY reach DESC, home_thana ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
