-- Monthly port arrivals against the same month one year earlier.
WITH g AS (
    SELECT i94PortOfEntryCity AS port_city, year(arrivedate) AS year, month(arrivedate) AS month, count(*) AS arrivals
    FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.port_city, a.year, a.month, a.arrivals, coalesce(p.arrivals, 0) AS prior_arrivals,
       CASE WHEN coalesce(p.arrivals, 0) > 0 THEN a.arrivals / p.arrivals - 1 END AS growth
FROM g a LEFT JOIN g p ON a.port_city = p.port_city AND p.year = a.year - 1 AND p.month = a.month
