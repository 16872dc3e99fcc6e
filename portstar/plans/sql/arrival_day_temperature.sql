-- Arrivals per arrival date with the date's mean temperature.
WITH f AS (SELECT arrivedate_id, count(*) AS arrivals FROM {fact_arrival} GROUP BY 1),
d AS (SELECT DISTINCT arrivedate FROM {clean_arrivals} WHERE arrivedate IS NOT NULL),
t AS (
    SELECT dt, avg(AverageTemperature) AS AverageTemperature
    FROM state_temperature WHERE Country = 'United States' AND AverageTemperature IS NOT NULL GROUP BY dt
)
SELECT strftime(d.arrivedate, '%Y-%m-%d') AS arrivedate_id, year(d.arrivedate) AS year, month(d.arrivedate) AS month,
       dayofweek(d.arrivedate) AS weekday, coalesce(f.arrivals, 0) AS arrivals, t.AverageTemperature
FROM d LEFT JOIN f ON strftime(d.arrivedate, '%Y-%m-%d') = f.arrivedate_id LEFT JOIN t ON d.arrivedate = t.dt
