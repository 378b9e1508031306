-- Age and gender predictions as one column each, one row per demographics row.
SELECT ifa, period,
  CASE WHEN attribute = 'age' THEN prediction END AS age,
  CASE WHEN attribute = 'gender' THEN prediction END AS gender
FROM demographics WHERE ifa IS NOT NULL AND attribute IN ('age', 'gender')
