-- Arrivals per (port city, destination) with the share of the port's arrivals.
WITH g AS (
    SELECT i94PortOfEntryCity AS port_city, i94AddressTo AS AddressTo, count(*) AS arrivals
    FROM {clean_arrivals} GROUP BY 1, 2
)
SELECT port_city, AddressTo, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY port_city) AS share FROM g
