-- Arrivals per destination state per thousand residents.
WITH f AS (SELECT AddressTo, count(*) AS arrivals FROM {fact_arrival} GROUP BY 1),
s AS (SELECT * FROM {clean_demography})
SELECT f.AddressTo, s.State, f.arrivals, s.TotalPopulation, 1000.0 * f.arrivals / s.TotalPopulation AS per_1000_residents
FROM f JOIN s ON f.AddressTo = s.StateCode
WHERE s.TotalPopulation > 0
