-- Arrival dates joined to every same-day temperature reading, distinct over all columns.
WITH d AS (SELECT DISTINCT arrivedate FROM {clean_arrivals} WHERE arrivedate IS NOT NULL),
t AS (
    SELECT dt, AverageTemperature, AverageTemperatureUncertainty
    FROM state_temperature WHERE Country = 'United States' AND AverageTemperature IS NOT NULL
)
SELECT DISTINCT strftime(d.arrivedate, '%Y-%m-%d') AS arrivedate_id, year(d.arrivedate) AS year,
       month(d.arrivedate) AS month, day(d.arrivedate) AS day, dayofweek(d.arrivedate) AS weekday,
       weekofyear(d.arrivedate) AS week, t.AverageTemperature, t.AverageTemperatureUncertainty
FROM d LEFT JOIN t ON d.arrivedate = t.dt
