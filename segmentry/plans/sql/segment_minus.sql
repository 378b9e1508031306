-- Churn-list devices that did not use the focal carrier in December 2021.
SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL
EXCEPT
SELECT a.ifa FROM activity a, unnest(a.connection) AS u(c)
WHERE a.period = '202112' AND a.ifa IS NOT NULL AND c.req_carrier_name = 'Nimbus/Tel'
