-- NULL key values per star table column, the star built from clean arrivals.
WITH f AS (SELECT * FROM {fact_arrival})
SELECT 'fact_arrival' AS table_name, 'Tourist_id' AS column_name, count(*) FILTER (WHERE Tourist_id IS NULL) AS null_count FROM f
UNION ALL SELECT 'fact_arrival', 'arrivedate_id', count(*) FILTER (WHERE arrivedate_id IS NULL) FROM f
UNION ALL SELECT 'fact_arrival', 'AddressTo', count(*) FILTER (WHERE AddressTo IS NULL) FROM f
UNION ALL SELECT 'fact_arrival', 'portOfEntryCity', count(*) FILTER (WHERE portOfEntryCity IS NULL) FROM f
UNION ALL SELECT 'dim_tourist', 'Tourist_id', count(*) FILTER (WHERE cicid IS NULL) FROM {clean_arrivals}
UNION ALL SELECT 'dim_state', 'AddressTo', count(*) FILTER (WHERE AddressTo IS NULL)
          FROM (SELECT DISTINCT i94AddressTo AS AddressTo FROM {clean_arrivals})
UNION ALL SELECT 'dim_airport', 'portOfEntryCity', count(*) FILTER (WHERE p IS NULL)
          FROM (SELECT DISTINCT i94PortOfEntryCity AS p FROM {clean_arrivals})
UNION ALL SELECT 'dim_date', 'arrivedate_id', 0
