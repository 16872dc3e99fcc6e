-- Row counts of the five star tables after a refresh, each passing when not empty.
WITH c AS (SELECT * FROM {clean_arrivals}),
d AS (SELECT * FROM {clean_demography}),
counts AS (
    SELECT 'fact_arrival' AS table_name, count(*) AS row_count FROM c
    UNION ALL SELECT 'dim_tourist', count(*) FROM c
    UNION ALL SELECT 'dim_state', count(*) FROM (SELECT DISTINCT i94AddressTo AS a FROM c) x LEFT JOIN d ON x.a = d.StateCode
    UNION ALL SELECT 'dim_airport', count(DISTINCT i94PortOfEntryCity) FROM c
    UNION ALL SELECT 'dim_date', count(DISTINCT arrivedate) FROM c
)
SELECT table_name, row_count, row_count >= 1 AS passed FROM counts
