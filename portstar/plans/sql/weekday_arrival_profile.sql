-- Arrivals per port city and weekday (Sunday 0) with the mean per such weekday in the period.
WITH c AS (SELECT * FROM {clean_arrivals} WHERE arrivedate IS NOT NULL),
days AS (
    SELECT dayofweek(CAST(d AS DATE)) AS weekday, count(*) AS n
    FROM (SELECT unnest(generate_series(min(arrivedate), max(arrivedate), INTERVAL 1 DAY)) AS d FROM c)
    GROUP BY 1
)
SELECT c.i94PortOfEntryCity AS port_city, dayofweek(c.arrivedate) AS weekday, count(*) AS arrivals,
       count(*) / max(days.n) AS mean_per_day
FROM c JOIN days ON dayofweek(c.arrivedate) = days.weekday
GROUP BY 1, 2
