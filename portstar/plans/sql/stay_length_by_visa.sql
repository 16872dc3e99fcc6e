-- Stay statistics per visa category and class.
WITH c AS (
    SELECT *, departdate - arrivedate AS stay,
           arrivedate IS NOT NULL AND departdate IS NOT NULL AND departdate >= arrivedate AS closed
    FROM {clean_arrivals}
)
SELECT Visa, visatype, count(*) AS arrivals,
       count(*) FILTER (WHERE closed) AS closed_stays,
       avg(stay) FILTER (WHERE closed) AS mean_stay_days,
       CAST(max(stay) FILTER (WHERE closed) AS INTEGER) AS max_stay_days,
       count(*) FILTER (WHERE arrivedate IS NOT NULL AND departdate IS NULL) AS open_stays,
       count(*) FILTER (WHERE departdate < arrivedate) AS reversed_stays
FROM c GROUP BY Visa, visatype
