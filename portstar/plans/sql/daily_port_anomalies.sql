-- Port-days above the port's mean daily arrivals plus three population standard deviations,
-- days without arrivals counting as zero: mean and variance follow from sums over the period's days.
WITH c AS (SELECT i94PortOfEntryCity AS port_city, arrivedate FROM {clean_arrivals} WHERE arrivedate IS NOT NULL),
period AS (SELECT CAST(max(arrivedate) - min(arrivedate) + 1 AS DOUBLE) AS days FROM c),
counts AS (SELECT port_city, arrivedate AS day, count(*) AS arrivals FROM c GROUP BY 1, 2),
stats AS (
    SELECT port_city, sum(arrivals) / (SELECT days FROM period) AS mean_daily,
           sum(arrivals * arrivals) / (SELECT days FROM period) AS mean_square
    FROM counts GROUP BY 1
)
SELECT n.port_city, n.day, n.arrivals, s.mean_daily,
       sqrt(greatest(s.mean_square - s.mean_daily * s.mean_daily, 0)) AS sd_daily
FROM counts n JOIN stats s USING (port_city)
WHERE n.arrivals > s.mean_daily + 3 * sqrt(greatest(s.mean_square - s.mean_daily * s.mean_daily, 0))
