-- Devices with more than one distinct cellular carrier name per month, by count.
WITH sims AS (
  SELECT a.period, a.ifa, count(DISTINCT m.mm_carrier_name) AS sims
  FROM connections a, unnest(a.mm_connection) AS u(m)
  WHERE a.ifa IS NOT NULL AND m.mm_con_type_desc = 'Cellular' AND m.mm_carrier_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT period, sims, count(*) AS reach, 1 AS dual_sim
FROM sims WHERE sims > 1 GROUP BY 1, 2
