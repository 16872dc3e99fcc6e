-- How often each combination of the four status flags occurs in the fact.
WITH f AS (SELECT * FROM {fact_arrival})
SELECT arrivalFlag, departureFlag, updateFlag, matchFlag, count(*) AS arrivals,
       count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY 1, 2, 3, 4
