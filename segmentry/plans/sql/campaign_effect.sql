WITH focal AS (
  SELECT DISTINCT ifa, period FROM (SELECT ifa, period, unnest(connection) AS c FROM activity) WHERE c.req_carrier_name = 'Nimbus/Tel'),
candidates AS (
  SELECT DISTINCT h.home_district AS district, h.ifa FROM home_location h
  WHERE h.period = '202101' AND h.ifa IN (SELECT ifa FROM activity WHERE period = '202101' AND ifa IS NOT NULL)
    AND h.ifa NOT IN (SELECT ifa FROM focal WHERE period = '202101' AND ifa IS NOT NULL)),
grouped AS (
  SELECT district, ifa, ifa IN (SELECT ifa FROM focal WHERE period = '202102' AND ifa IS NOT NULL) AS gained,
    EXISTS (FROM campaign_list l WHERE l.ifa = c.ifa AND l.district = c.district) AS listed,
    NOT EXISTS (FROM campaign_list l WHERE l.ifa = c.ifa) AS other
  FROM candidates c),
counts AS (
  SELECT district, count(*) FILTER (listed) AS listed, count(*) FILTER (listed AND gained) AS listed_gained,
    count(*) FILTER (other) AS others, count(*) FILTER (other AND gained) AS others_gained
  FROM (SELECT DISTINCT district FROM campaign_list WHERE district IS NOT NULL) LEFT JOIN grouped USING (district) GROUP BY district),
shares AS (
  SELECT *, listed_gained / nullif(listed, 0) AS p, others_gained / nullif(others, 0) AS q,
    3.8416 / nullif(listed, 0) AS u, 3.8416 / nullif(others, 0) AS v FROM counts),
limits AS (
  SELECT *, (p + u / 2 - sqrt(p * (1 - p) * u + u * u / 4)) / (1 + u) AS p1, (p + u / 2 + sqrt(p * (1 - p) * u + u * u / 4)) / (1 + u) AS p2,
    (q + v / 2 - sqrt(q * (1 - q) * v + v * v / 4)) / (1 + v) AS q1, (q + v / 2 + sqrt(q * (1 - q) * v + v * v / 4)) / (1 + v) AS q2 FROM shares)
SELECT district, listed, listed_gained, others, others_gained, p - q AS effect,
  p - q - sqrt((p - p1) ** 2 + (q2 - q) ** 2) AS low, p - q + sqrt((p2 - p) ** 2 + (q - q1) ** 2) AS high
FROM limits
