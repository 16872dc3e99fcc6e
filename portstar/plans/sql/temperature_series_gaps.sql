-- First and last valued month per (Country, State) series and the months missing between.
WITH s AS (SELECT DISTINCT Country, State FROM state_temperature),
v AS (
    SELECT Country, State, min(m) AS first_month, max(m) AS last_month, count(DISTINCT m) AS present
    FROM (SELECT Country, State, CAST(date_trunc('month', dt) AS DATE) AS m
          FROM state_temperature WHERE AverageTemperature IS NOT NULL)
    GROUP BY 1, 2
)
SELECT s.Country, s.State, v.first_month, v.last_month,
       CAST(coalesce(date_diff('month', v.first_month, v.last_month) + 1, 0) AS INTEGER) AS expected_months,
       CAST(coalesce(v.present, 0) AS INTEGER) AS present_months,
       CAST(coalesce(date_diff('month', v.first_month, v.last_month) + 1, 0) - coalesce(v.present, 0) AS INTEGER) AS missing_months
FROM s LEFT JOIN v ON s.Country = v.Country AND s.State = v.State
