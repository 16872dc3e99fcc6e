-- One row per arrival month with a count per visa category.
SELECT year(arrivedate) AS year, month(arrivedate) AS month,
       count(*) FILTER (WHERE Visa = 'Business') AS business,
       count(*) FILTER (WHERE Visa = 'Pleasure') AS pleasure,
       count(*) FILTER (WHERE Visa = 'Student') AS student,
       count(*) AS total
FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2
