-- Idents sent more than once and the attributes that differ between copies.
WITH g AS (
    SELECT ident, count(*) AS copies,
        count(DISTINCT coalesce(coordinate, chr(0))) > 1 AS coordinate,
        count(DISTINCT coalesce(elevation_ft, chr(0))) > 1 AS elevation_ft,
        count(DISTINCT coalesce(geocode, chr(0))) > 1 AS geocode,
        count(DISTINCT coalesce(gps_code, chr(0))) > 1 AS gps_code,
        count(DISTINCT coalesce(iata_code, chr(0))) > 1 AS iata_code,
        count(DISTINCT coalesce(iso_country, chr(0))) > 1 AS iso_country,
        count(DISTINCT coalesce(iso_region, chr(0))) > 1 AS iso_region,
        count(DISTINCT coalesce(latitude_deg, chr(0))) > 1 AS latitude_deg,
        count(DISTINCT coalesce(local_code, chr(0))) > 1 AS local_code,
        count(DISTINCT coalesce(longitude_deg, chr(0))) > 1 AS longitude_deg,
        count(DISTINCT coalesce(municipality, chr(0))) > 1 AS municipality,
        count(DISTINCT coalesce(name, chr(0))) > 1 AS name,
        count(DISTINCT coalesce(statecode, chr(0))) > 1 AS statecode,
        count(DISTINCT coalesce(type, chr(0))) > 1 AS type
    FROM airport_feed GROUP BY ident HAVING count(*) > 1
)
SELECT ident, copies, concat_ws(',',
    CASE WHEN coordinate THEN 'coordinate' END, CASE WHEN elevation_ft THEN 'elevation_ft' END,
    CASE WHEN geocode THEN 'geocode' END, CASE WHEN gps_code THEN 'gps_code' END,
    CASE WHEN iata_code THEN 'iata_code' END, CASE WHEN iso_country THEN 'iso_country' END,
    CASE WHEN iso_region THEN 'iso_region' END, CASE WHEN latitude_deg THEN 'latitude_deg' END,
    CASE WHEN local_code THEN 'local_code' END, CASE WHEN longitude_deg THEN 'longitude_deg' END,
    CASE WHEN municipality THEN 'municipality' END, CASE WHEN name THEN 'name' END,
    CASE WHEN statecode THEN 'statecode' END, CASE WHEN type THEN 'type' END) AS differing_columns
FROM g
