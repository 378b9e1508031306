-- Each carrier's 4G users per month, carrier and 4G on the same request record.
SELECT DISTINCT r.req_carrier_name AS carrier, a.period, a.ifa
FROM connections a, unnest(a.req_connection) AS u(r)
WHERE a.ifa IS NOT NULL AND r.req_con_type_desc = '4G'
  AND r.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
