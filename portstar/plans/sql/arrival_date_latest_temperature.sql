WITH readings AS (
  SELECT dt, avg(AverageTemperature) AS t, avg(AverageTemperatureUncertainty) AS u
  FROM state_temperature WHERE Country = 'United States' AND AverageTemperature IS NOT NULL GROUP BY dt
), dates AS (SELECT DISTINCT arrivedate FROM {clean_arrivals} WHERE arrivedate IS NOT NULL)
SELECT strftime(arrivedate, '%Y-%m-%d') AS arrivedate_id, dt AS reading_date,
       t AS AverageTemperature, u AS AverageTemperatureUncertainty
FROM dates ASOF LEFT JOIN readings ON arrivedate >= dt
