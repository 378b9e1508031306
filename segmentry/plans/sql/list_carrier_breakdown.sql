-- Distinct devices per carrier as spelt in the churn list and in each campaign list.
SELECT 'churn' AS list_name, carrier, count(DISTINCT ifa) AS reach FROM churn_list GROUP BY 1, 2
UNION ALL
SELECT district, carrier, count(DISTINCT ifa) FROM campaign_list
WHERE district IS NOT NULL GROUP BY 1, 2
