-- Monthly arrivals per port city with the share of the month.
WITH g AS (
    SELECT year(arrivedate) AS year, month(arrivedate) AS month, i94PortOfEntryCity AS port_city, count(*) AS arrivals
    FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, port_city, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY year, month) AS share FROM g
