-- City demography rows with gaps filled by means over complete rows.
WITH n AS (
    SELECT lower(city) AS City, lower(state) AS State, median_age AS MedianAge, male_population AS MalePopulation,
           female_population AS FemalePopulation, total_population AS TotalPopulation,
           number_of_veterans AS NumberOfVeterans, foreign_born AS ForeignBorn,
           average_household_size AS AverageHouseholdSize, upper(state_code) AS StateCode, race AS Race
    FROM city_demography
), m AS (
    SELECT avg(MalePopulation) AS mp, avg(FemalePopulation) AS fp, avg(NumberOfVeterans) AS nv,
           avg(ForeignBorn) AS fb, avg(AverageHouseholdSize) AS hs
    FROM n
    WHERE City IS NOT NULL AND State IS NOT NULL AND MedianAge IS NOT NULL AND MalePopulation IS NOT NULL
      AND FemalePopulation IS NOT NULL AND TotalPopulation IS NOT NULL AND NumberOfVeterans IS NOT NULL
      AND ForeignBorn IS NOT NULL AND AverageHouseholdSize IS NOT NULL AND StateCode IS NOT NULL AND Race IS NOT NULL
)
SELECT City, State, MedianAge,
       coalesce(MalePopulation, CAST(trunc((SELECT mp FROM m)) AS INTEGER)) AS MalePopulation,
       coalesce(FemalePopulation, CAST(trunc((SELECT fp FROM m)) AS INTEGER)) AS FemalePopulation,
       TotalPopulation,
       coalesce(NumberOfVeterans, CAST(trunc((SELECT nv FROM m)) AS INTEGER)) AS NumberOfVeterans,
       coalesce(ForeignBorn, CAST(trunc((SELECT fb FROM m)) AS INTEGER)) AS ForeignBorn,
       coalesce(AverageHouseholdSize, (SELECT hs FROM m)) AS AverageHouseholdSize,
       StateCode, Race
FROM n
