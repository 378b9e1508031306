-- Per competing carrier, devices with a cellular record and that carrier, 202110-202112.
WITH win AS (
  SELECT * FROM activity WHERE ifa IS NOT NULL AND period BETWEEN '202110' AND '202112'
), cell AS (
  SELECT DISTINCT a.ifa FROM win a, unnest(a.connection) AS u(c)
  WHERE c.mm_con_type_desc = 'Cellular'
), others AS (
  SELECT DISTINCT c.req_carrier_name AS carrier, a.ifa FROM win a, unnest(a.connection) AS u(c)
  WHERE c.req_carrier_name IS NOT NULL AND c.req_carrier_name NOT IN ('Nimbus/Tel', 'NaN')
)
SELECT o.carrier, o.ifa FROM others o JOIN cell USING (ifa)
