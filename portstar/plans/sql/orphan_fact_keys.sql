-- Fact rows per foreign key whose non-NULL value matches no dimension key.
WITH f AS (SELECT * FROM {fact_arrival}),
c AS (SELECT * FROM {clean_arrivals})
SELECT 'Tourist_id' AS fk_column, count(*) AS orphans FROM f
    WHERE Tourist_id IS NOT NULL AND Tourist_id NOT IN (SELECT cicid FROM c)
UNION ALL SELECT 'arrivedate_id', count(*) FROM f
    WHERE arrivedate_id IS NOT NULL
      AND arrivedate_id NOT IN (SELECT strftime(arrivedate, '%Y-%m-%d') FROM c WHERE arrivedate IS NOT NULL)
UNION ALL SELECT 'AddressTo', count(*) FROM f
    WHERE AddressTo IS NOT NULL AND AddressTo NOT IN (SELECT i94AddressTo FROM c WHERE i94AddressTo IS NOT NULL)
UNION ALL SELECT 'portOfEntryCity', count(*) FROM f
    WHERE portOfEntryCity IS NOT NULL AND portOfEntryCity NOT IN (SELECT i94PortOfEntryCity FROM c WHERE i94PortOfEntryCity IS NOT NULL)
