-- Devices with a listed handset name, December 2021.
SELECT DISTINCT ifa, device_name FROM affluence
WHERE period = '202112' AND ifa IS NOT NULL
  AND (starts_with(device_name, 'Zentri ') OR starts_with(device_name, 'Pexa '))
