-- Monthly agreement of model predictions with surveyed labels, per attribute.
SELECT period, attribute, labelled_rows, agree_rows,
       CASE WHEN labelled_rows > 0 THEN agree_rows / labelled_rows END AS agreement
FROM (
  SELECT period, attribute,
    count(*) FILTER (WHERE ifa IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL)
      AS labelled_rows,
    count(*) FILTER (WHERE ifa IS NOT NULL AND label IS NOT NULL AND prediction IS NOT NULL
                       AND label = prediction) AS agree_rows
  FROM demographics GROUP BY 1, 2)
