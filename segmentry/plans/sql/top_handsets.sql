-- Top 20 (handset name, model) pairs by distinct devices in each carrier's monthly segment.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), hs AS (
  SELECT DISTINCT period, ifa, device.device_name AS device_name,
         device.device_model AS device_model
  FROM activity WHERE ifa IS NOT NULL
), counts AS (
  SELECT s.carrier, s.period, h.device_name, h.device_model, count(DISTINCT s.ifa) AS reach
  FROM seg s JOIN hs h ON s.period = h.period AND s.ifa = h.ifa
  GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY carrier, period
        ORDER BY reach DESC, device_name ASC NULLS LAST, device_model ASC NULLS LAST) AS rank
  FROM counts
)
SELECT carrier, period, device_name, device_model, reach, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 20
