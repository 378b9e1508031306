-- Every connection record of every activity row.
SELECT a.ifa, a.country, a.period, c.req_carrier_name, c.mm_con_type_desc, c.req_con_type
FROM activity a, unnest(a.connection) AS u(c)
