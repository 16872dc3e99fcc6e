WITH stays AS (
  SELECT i94AddressTo AS state, arrivedate, departdate FROM {clean_arrivals}
  WHERE arrivedate IS NOT NULL AND (departdate IS NULL OR departdate >= arrivedate)
), days AS (
  SELECT CAST(unnest(range(min(arrivedate), max(arrivedate) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT day, state, count(*) AS present
FROM days JOIN stays ON arrivedate <= day AND (departdate IS NULL OR day <= departdate)
GROUP BY day, state
