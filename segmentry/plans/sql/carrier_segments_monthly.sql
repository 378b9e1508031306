-- Every carrier's monthly user segment.
SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
FROM activity a, unnest(a.connection) AS u(c)
WHERE a.ifa IS NOT NULL
  AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
