-- Airport counts and elevation figures per region state and type.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ident ORDER BY TRY_CAST(_c0 AS DOUBLE), _c0) AS pick FROM airport_feed
), a AS (
    SELECT CASE WHEN strpos(iso_region, '-') > 0 THEN upper(substr(iso_region, strpos(iso_region, '-') + 1)) END AS iso_region_state,
           type, CAST(trunc(TRY_CAST(elevation_ft AS DOUBLE)) AS INTEGER) AS elevation
    FROM ranked WHERE pick = 1
)
SELECT iso_region_state, type, count(*) AS airports, count(elevation) AS with_elevation,
       avg(elevation) AS mean_elevation_ft, max(elevation) AS max_elevation_ft
FROM a GROUP BY 1, 2
