-- Travellers who arrived in April 2016 and left strictly later: first ten by Tourist_id.
WITH fact AS (SELECT * FROM {fact_arrival}),
tourist AS (SELECT DISTINCT cicid AS Tourist_id FROM {clean_arrivals}),
dates AS (
    SELECT DISTINCT strftime(arrivedate, '%Y-%m-%d') AS arrivedate_id, year(arrivedate) AS year, month(arrivedate) AS month
    FROM {clean_arrivals} WHERE arrivedate IS NOT NULL
)
SELECT f.Tourist_id, f.arrivedate_id, f.departdate, f.arrivalFlag, f.departureFlag, f.updateFlag, f.matchFlag
FROM fact f JOIN tourist t ON f.Tourist_id = t.Tourist_id JOIN dates d ON f.arrivedate_id = d.arrivedate_id
WHERE d.year = 2016 AND d.month = 4 AND CAST(f.arrivedate_id AS DATE) < f.departdate
ORDER BY f.Tourist_id
LIMIT 10
