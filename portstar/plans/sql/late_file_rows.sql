-- Rows filed in another month than their arrival month.
WITH r AS (
    SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
           DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER) AS arrived
    FROM arrival_feed WHERE arrdate IS NOT NULL AND arrdate <> 0
)
SELECT file_year, file_month, year(arrived) AS arrival_year, month(arrived) AS arrival_month, count(*) AS rows
FROM r WHERE NOT (file_year = year(arrived) AND file_month = month(arrived))
GROUP BY 1, 2, 3, 4
