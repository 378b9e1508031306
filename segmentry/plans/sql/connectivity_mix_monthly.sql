-- Devices per month by connectivity: any record, known codes, cellular, Wi-Fi, both.
WITH dev AS (
  SELECT period, ifa,
    bool_or(coalesce(len(connection), 0) > 0) AS has_any,
    bool_or(coalesce(list_bool_or(list_transform(connection,
        lambda c: coalesce(c.req_con_type IN (1, 2, 4, 5, 6), false))), false)) AS listed,
    bool_or(coalesce(list_bool_or(list_transform(connection,
        lambda c: coalesce(c.mm_con_type_desc = 'Cellular', false))), false)) AS cellular,
    bool_or(coalesce(list_bool_or(list_transform(connection,
        lambda c: coalesce(c.req_con_type = 2, false))), false)) AS wifi
  FROM activity GROUP BY 1, 2
)
SELECT period,
  count(*) FILTER (WHERE ifa IS NOT NULL AND has_any) AS any_devices,
  count(*) FILTER (WHERE ifa IS NOT NULL AND listed) AS listed_network_devices,
  count(*) FILTER (WHERE ifa IS NOT NULL AND cellular) AS cellular_devices,
  count(*) FILTER (WHERE ifa IS NOT NULL AND wifi) AS wifi_devices,
  count(*) FILTER (WHERE ifa IS NOT NULL AND cellular AND wifi) AS both_devices
FROM dev GROUP BY 1
