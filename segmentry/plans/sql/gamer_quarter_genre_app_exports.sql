-- Apps ranked by distinct gamers inside each game genre, October-December 2021 pooled.
WITH names AS (
  SELECT m.bundle, l.app_l1_name, l.app_l2_name
  FROM app_master m JOIN app_level l ON m.app_level_id = l.app_level_id
), rec AS (
  SELECT a.ifa, e.asn, n.app_l1_name, n.app_l2_name
  FROM activity a, unnest(a.app) AS u(e)
  JOIN names n ON n.bundle = e.bundle
  WHERE a.ifa IS NOT NULL AND a.period IN ('202110', '202111', '202112')
), gamers AS (
  SELECT DISTINCT ifa FROM rec WHERE app_l1_name = 'Games'
), genres AS (
  SELECT DISTINCT app_l2_name AS genre FROM app_level
  WHERE app_l1_name = 'Games' AND app_l2_name IS NOT NULL
), counts AS (
  SELECT g.genre, r.asn, count(DISTINCT r.ifa) AS reach
  FROM rec r JOIN gamers USING (ifa) JOIN genres g ON r.app_l2_name = g.genre
  GROUP BY 1, 2
)
SELECT genre, asn, reach,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY reach DESC, asn ASC NULLS LAST)
            AS INTEGER) AS rank
FROM counts
