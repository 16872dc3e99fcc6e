-- Rows held by each staging table: those of its cleaned dataset.
SELECT 'staging_immigration' AS staging_table, count(*) AS row_count FROM {clean_arrivals}
UNION ALL SELECT 'staging_airport', count(*) FROM {clean_airports}
UNION ALL SELECT 'staging_demography', count(*) FROM {clean_demography}
UNION ALL SELECT 'staging_landtemp', count(*) FROM state_temperature
    WHERE Country = 'United States' AND AverageTemperature IS NOT NULL
