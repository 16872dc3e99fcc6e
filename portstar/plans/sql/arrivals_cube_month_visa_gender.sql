-- Arrival counts for every grouping set of month, visa and gender.
WITH c AS (SELECT strftime(arrivedate, '%Y-%m') AS month_key, Visa, gender FROM {clean_arrivals})
SELECT concat_ws(',',
           CASE WHEN grouping(month_key) = 0 THEN 'month_key' END,
           CASE WHEN grouping(Visa) = 0 THEN 'Visa' END,
           CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS level,
       month_key, Visa, gender, count(*) AS arrivals
FROM c GROUP BY CUBE (month_key, Visa, gender)
