-- Arrivals by citizenship label and visa with the share of the citizenship.
WITH g AS (SELECT i94citizenship AS citizenship, Visa, count(*) AS arrivals FROM {clean_arrivals} GROUP BY 1, 2)
SELECT citizenship, Visa, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY citizenship) AS share FROM g
