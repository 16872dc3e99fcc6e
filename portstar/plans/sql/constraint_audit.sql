-- Violations of declared keys, NOT NULL, UNIQUE and byte widths in the star tables.
WITH s AS (SELECT * FROM {star_tables}),
f AS (SELECT * FROM s WHERE t = 'fact_arrival'),
tr AS (SELECT * FROM s WHERE t = 'dim_tourist'),
st AS (SELECT * FROM s WHERE t = 'dim_state'),
ap AS (SELECT * FROM s WHERE t = 'dim_airport'),
dd AS (SELECT * FROM s WHERE t = 'dim_date')
SELECT 'fact_arrival' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT (k1, k2, k3)) AS violations FROM f
UNION ALL SELECT 'fact_arrival', 'not_null', count(*) FILTER (WHERE k1 IS NULL OR k2 IS NULL OR k3 IS NULL) FROM f
UNION ALL SELECT 'fact_arrival', 'width:AddressTo', count(*) FILTER (WHERE strlen(AddressTo) > 5) FROM f
UNION ALL SELECT 'fact_arrival', 'width:portOfEntryCity', count(*) FILTER (WHERE strlen(portOfEntryCity) > 30) FROM f
UNION ALL SELECT 'fact_arrival', 'width:arrivalFlag', count(*) FILTER (WHERE strlen(arrivalFlag) > 5) FROM f
UNION ALL SELECT 'fact_arrival', 'width:departureFlag', count(*) FILTER (WHERE strlen(departureFlag) > 5) FROM f
UNION ALL SELECT 'fact_arrival', 'width:updateFlag', count(*) FILTER (WHERE strlen(updateFlag) > 5) FROM f
UNION ALL SELECT 'fact_arrival', 'width:matchFlag', count(*) FILTER (WHERE strlen(matchFlag) > 5) FROM f
UNION ALL SELECT 'fact_arrival', 'width:admittedDate', count(*) FILTER (WHERE strlen(admittedDate) > 10) FROM f
UNION ALL SELECT 'fact_arrival', 'width:arrivedate_id', count(*) FILTER (WHERE strlen(k3) > 20) FROM f
UNION ALL SELECT 'dim_tourist', 'primary_key', count(*) - count(DISTINCT k2) FROM tr
UNION ALL SELECT 'dim_tourist', 'not_null', count(*) FILTER (WHERE k2 IS NULL) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:gender', count(*) FILTER (WHERE strlen(gender) > 5) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:Visa', count(*) FILTER (WHERE strlen(Visa) > 20) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:visatype', count(*) FILTER (WHERE strlen(visatype) > 10) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:visapost', count(*) FILTER (WHERE strlen(visapost) > 10) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:airline', count(*) FILTER (WHERE strlen(airline) > 10) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:issuanceNum', count(*) FILTER (WHERE strlen(issuanceNum) > 10) FROM tr
UNION ALL SELECT 'dim_tourist', 'width:flight_no', count(*) FILTER (WHERE strlen(flight_no) > 20) FROM tr
UNION ALL SELECT 'dim_state', 'primary_key', count(*) - count(DISTINCT AddressTo) FROM st
UNION ALL SELECT 'dim_state', 'not_null', count(*) FILTER (WHERE AddressTo IS NULL) FROM st
UNION ALL SELECT 'dim_state', 'width:AddressTo', count(*) FILTER (WHERE strlen(AddressTo) > 5) FROM st
UNION ALL SELECT 'dim_state', 'width:StateCode', count(*) FILTER (WHERE strlen(StateCode) > 5) FROM st
UNION ALL SELECT 'dim_state', 'width:State', count(*) FILTER (WHERE strlen(State) > 20) FROM st
UNION ALL SELECT 'dim_airport', 'primary_key', count(*) - count(DISTINCT k1) FROM ap
UNION ALL SELECT 'dim_airport', 'not_null', count(*) FILTER (WHERE k1 IS NULL OR portOfEntryCity IS NULL) FROM ap
UNION ALL SELECT 'dim_airport', 'unique', count(*) - count(DISTINCT portOfEntryCity) FROM ap
UNION ALL SELECT 'dim_airport', 'width:airport_code', count(*) FILTER (WHERE strlen(airport_code) > 10) FROM ap
UNION ALL SELECT 'dim_airport', 'width:portOfEntryCity', count(*) FILTER (WHERE strlen(portOfEntryCity) > 30) FROM ap
UNION ALL SELECT 'dim_airport', 'width:gps_code', count(*) FILTER (WHERE strlen(gps_code) > 5) FROM ap
UNION ALL SELECT 'dim_airport', 'width:iata_code', count(*) FILTER (WHERE strlen(iata_code) > 5) FROM ap
UNION ALL SELECT 'dim_airport', 'width:local_code', count(*) FILTER (WHERE strlen(local_code) > 5) FROM ap
UNION ALL SELECT 'dim_airport', 'width:iso_country', count(*) FILTER (WHERE strlen(iso_country) > 5) FROM ap
UNION ALL SELECT 'dim_airport', 'width:statecode', count(*) FILTER (WHERE strlen(statecode_col) > 5) FROM ap
UNION ALL SELECT 'dim_date', 'primary_key', count(*) - count(DISTINCT k3) FROM dd
UNION ALL SELECT 'dim_date', 'not_null', count(*) FILTER (WHERE k3 IS NULL) FROM dd
UNION ALL SELECT 'dim_date', 'width:arrivedate_id', count(*) FILTER (WHERE strlen(k3) > 20) FROM dd
