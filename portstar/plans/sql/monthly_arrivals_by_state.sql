-- Monthly arrivals per destination with the mean age.
SELECT CAST(year(arrivedate) AS INTEGER) AS year, CAST(month(arrivedate) AS INTEGER) AS month,
       i94AddressTo AS AddressTo, count(*) AS arrivals, avg(i94age) AS mean_age
FROM {clean_arrivals} WHERE arrivedate IS NOT NULL GROUP BY 1, 2, 3
