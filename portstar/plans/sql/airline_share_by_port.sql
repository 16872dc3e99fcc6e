-- The three carriers with the most arrivals per port city, with their share of the port.
WITH g AS (
    SELECT i94PortOfEntryCity AS port_city, airline, count(*) AS arrivals
    FROM {clean_arrivals} WHERE airline <> 'Nil' GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY port_city ORDER BY arrivals DESC, airline ASC) AS rank,
           arrivals / sum(arrivals) OVER (PARTITION BY port_city) AS share
    FROM g
)
SELECT port_city, CAST(rank AS INTEGER) AS rank, airline, arrivals, share FROM r WHERE rank <= 3
