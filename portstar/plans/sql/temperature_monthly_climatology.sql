-- Mean, minimum and maximum temperature per United States state and calendar month.
WITH r AS (
    SELECT lower(State) AS state, dt, avg(AverageTemperature) AS t
    FROM state_temperature WHERE Country = 'United States' AND AverageTemperature IS NOT NULL
    GROUP BY 1, 2
)
SELECT state, month(dt) AS month, count(*) AS readings, avg(t) AS mean_temperature,
       min(t) AS min_temperature, max(t) AS max_temperature
FROM r GROUP BY 1, 2
