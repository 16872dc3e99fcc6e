-- Daily port arrivals with the trailing seven-day total.
WITH g AS (
    SELECT i94PortOfEntryCity AS port_city, arrivedate AS day, count(*) AS arrivals
    FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2
)
SELECT port_city, day, arrivals,
       sum(arrivals) OVER (PARTITION BY port_city ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS arrivals_7d
FROM g
