-- Arrivals by ten-year age band and gender with the share of all arrivals.
WITH c AS (SELECT * FROM {clean_arrivals})
SELECT CAST(10 * floor(i94age / 10) AS INTEGER) AS age_band, gender, count(*) AS arrivals,
       count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY 1, 2
