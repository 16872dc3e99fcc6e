-- Per port city: whether an airport's lower-cased city matched it, and its arrivals.
WITH ports AS (SELECT i94PortOfEntryCity AS portOfEntryCity, count(*) AS arrivals FROM {clean_arrivals} GROUP BY 1),
cities AS (SELECT DISTINCT lower(City) AS city FROM {clean_airports})
SELECT p.portOfEntryCity, c.city IS NOT NULL AS matched, p.arrivals
FROM ports p LEFT JOIN cities c ON p.portOfEntryCity = c.city
