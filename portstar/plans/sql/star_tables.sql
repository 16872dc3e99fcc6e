-- Not a job: the star tables of a first refresh as one tagged row set, shared by the audits.
WITH c AS (SELECT * FROM {clean_arrivals}),
demo AS (SELECT * FROM {clean_demography}),
air AS (
    SELECT * EXCLUDE (pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(City) ORDER BY ident) AS pick FROM {clean_airports}
    ) WHERE pick = 1
),
ports AS (SELECT DISTINCT i94PortOfEntryCity AS portOfEntryCity FROM c),
codes AS (SELECT DISTINCT i94AddressTo AS AddressTo FROM c)
SELECT 'fact_arrival' AS t, row_number() OVER () AS k1, cicid AS k2, strftime(arrivedate, '%Y-%m-%d') AS k3,
       i94AddressTo AS AddressTo, i94PortOfEntryCity AS portOfEntryCity, entdepa AS arrivalFlag, entdepd AS departureFlag,
       entdepu AS updateFlag, matflag AS matchFlag, dtaddto AS admittedDate, CAST(NULL AS VARCHAR) AS gender,
       CAST(NULL AS VARCHAR) AS Visa, CAST(NULL AS VARCHAR) AS visatype, CAST(NULL AS VARCHAR) AS visapost,
       CAST(NULL AS VARCHAR) AS airline, CAST(NULL AS VARCHAR) AS issuanceNum, CAST(NULL AS VARCHAR) AS flight_no,
       CAST(NULL AS VARCHAR) AS StateCode, CAST(NULL AS VARCHAR) AS State, CAST(NULL AS VARCHAR) AS airport_code,
       CAST(NULL AS VARCHAR) AS gps_code, CAST(NULL AS VARCHAR) AS iata_code, CAST(NULL AS VARCHAR) AS local_code,
       CAST(NULL AS VARCHAR) AS iso_country, CAST(NULL AS VARCHAR) AS statecode_col, departdate
FROM c
UNION ALL
SELECT 'dim_tourist', NULL, cicid, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, gender, Visa, visatype, NULL,
       airline, insnum, fltno, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM c
UNION ALL
SELECT 'dim_state', NULL, NULL, NULL, codes.AddressTo, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, demo.StateCode, demo.State, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM codes LEFT JOIN demo ON codes.AddressTo = demo.StateCode
UNION ALL
SELECT 'dim_airport', row_number() OVER (), NULL, NULL, NULL, ports.portOfEntryCity, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, air.ident, air.gps_code, air.iata_code, air.local_code,
       air.iso_country, air.statecode, NULL
FROM ports LEFT JOIN air ON ports.portOfEntryCity = lower(air.City)
UNION ALL
SELECT 'dim_date', NULL, NULL, d, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT DISTINCT strftime(arrivedate, '%Y-%m-%d') AS d FROM c WHERE arrivedate IS NOT NULL)
