-- Devices with a handset priced 550 or more, with the price, December 2021.
SELECT DISTINCT ifa, price FROM affluence
WHERE period = '202112' AND ifa IS NOT NULL AND price >= 550
