-- Devices by carrier in one month and in the next; NULL: on none of the four.
WITH periods AS (
  SELECT period, lead(period) OVER (ORDER BY period) AS next_period
  FROM (SELECT DISTINCT period FROM connections)
),
users AS (
  SELECT DISTINCT c.period, c.ifa, e.req_carrier_name AS carrier
  FROM connections c, unnest(c.req_connection) AS u(e)
  WHERE c.ifa IS NOT NULL
    AND e.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
),
pairs AS (
  SELECT p.period, p.next_period, a.ifa, a.carrier AS from_carrier, b.carrier AS to_carrier
  FROM periods p JOIN users a ON a.period = p.period
  LEFT JOIN users b ON b.period = p.next_period AND b.ifa = a.ifa
  WHERE p.next_period IS NOT NULL
  UNION ALL
  SELECT p.period, p.next_period, b.ifa, NULL, b.carrier
  FROM periods p JOIN users b ON b.period = p.next_period
  WHERE NOT EXISTS (SELECT 1 FROM users a WHERE a.period = p.period AND a.ifa = b.ifa)
)
SELECT period, next_period, from_carrier, to_carrier, count(*) AS devices
FROM pairs GROUP BY ALL
