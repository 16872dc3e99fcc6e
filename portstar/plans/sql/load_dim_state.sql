-- Each destination code with the matching state's demography (NULLs when none).
WITH d AS (SELECT * FROM {clean_demography}),
a AS (SELECT DISTINCT i94AddressTo AS AddressTo FROM {clean_arrivals})
SELECT a.AddressTo, d.StateCode, d.State, d.MedianAge, d.MalePopulation, d.FemalePopulation, d.TotalPopulation,
       d.NumberOfVeterans, d.ForeignBorn, d.AverageHouseholdSize
FROM a LEFT JOIN d ON a.AddressTo = d.StateCode
