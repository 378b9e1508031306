-- Distinct devices per final affluence class in each carrier's segment, 202107-202112.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), f AS (
  SELECT DISTINCT period, ifa, final_affluence FROM affluence
  WHERE ifa IS NOT NULL AND period BETWEEN '202107' AND '202112'
)
SELECT s.carrier, s.period, f.final_affluence, count(DISTINCT s.ifa) AS reach
FROM seg s LEFT JOIN f ON s.period = f.period AND s.ifa = f.ifa
WHERE s.period BETWEEN '202107' AND '202112'
GROUP BY 1, 2, 3
