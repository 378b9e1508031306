-- Devices the churn list names under kestrel or orbita.
SELECT DISTINCT ifa FROM churn_list WHERE ifa IS NOT NULL AND carrier IN ('kestrel', 'orbita')
