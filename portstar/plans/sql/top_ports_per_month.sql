-- The ten busiest port cities per month, ties by name.
WITH g AS (
    SELECT year(arrivedate) AS year, month(arrivedate) AS month, i94PortOfEntryCity AS port_city, count(*) AS arrivals
    FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2, 3
), r AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY arrivals DESC, port_city ASC) AS rank FROM g
)
SELECT year, month, rank, port_city, arrivals FROM r WHERE rank <= 10
