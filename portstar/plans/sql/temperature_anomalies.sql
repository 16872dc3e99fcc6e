-- Each state-month temperature against the state's mean for that calendar month.
WITH r AS (
    SELECT lower(State) AS state, dt, avg(AverageTemperature) AS temperature
    FROM state_temperature WHERE Country = 'United States' AND AverageTemperature IS NOT NULL
    GROUP BY 1, 2
)
SELECT state, dt, temperature,
       avg(temperature) OVER (PARTITION BY state, month(dt)) AS climate_mean,
       temperature - avg(temperature) OVER (PARTITION BY state, month(dt)) AS anomaly
FROM r
