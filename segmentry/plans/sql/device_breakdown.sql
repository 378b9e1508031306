-- Top 10 values of each handset attribute by distinct devices, per carrier segment and month.
WITH seg AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.period, a.ifa
  FROM activity a, unnest(a.connection) AS u(c)
  WHERE a.ifa IS NOT NULL
    AND c.req_carrier_name IN ('Nimbus/Tel', 'Kestrel/Link', 'Orbita', 'Lumen')
), vals AS (
  SELECT DISTINCT period, ifa, 'major_os' AS attribute, device.major_os AS value
  FROM activity WHERE ifa IS NOT NULL
  UNION
  SELECT DISTINCT period, ifa, 'device_manufacturer', device.device_manufacturer
  FROM activity WHERE ifa IS NOT NULL
  UNION
  SELECT DISTINCT period, ifa, 'device_model', device.device_model
  FROM activity WHERE ifa IS NOT NULL
  UNION
  SELECT DISTINCT period, ifa, 'device_year_of_release', device.device_year_of_release
  FROM activity WHERE ifa IS NOT NULL
), counts AS (
  SELECT s.carrier, s.period, v.attribute, v.value, count(DISTINCT s.ifa) AS reach
  FROM seg s JOIN vals v ON s.period = v.period AND s.ifa = v.ifa
  GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY carrier, period, attribute
                               ORDER BY reach DESC, value ASC NULLS LAST) AS rank
  FROM counts
)
SELECT carrier, period, attribute, value, reach, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
