-- Clean-arrival counts per port city and arrival day.
SELECT i94PortOfEntryCity AS port_city, arrivedate AS day, count(*) AS arrivals
FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2
