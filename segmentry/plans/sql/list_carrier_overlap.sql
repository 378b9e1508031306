-- Churn-list devices under kestrel, under orbita, and under both.
WITH a AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL AND carrier = 'kestrel'),
b AS (SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL AND carrier = 'orbita')
SELECT (SELECT count(*) FROM a) AS a_devices, (SELECT count(*) FROM b) AS b_devices,
       (SELECT count(*) FROM a JOIN b USING (ifa)) AS both_devices
