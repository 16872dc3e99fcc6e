-- Raw rows per file month and what each cleaning rule removed.
WITH m AS (
    SELECT a.*, mc.label = 'Air' AS air, coalesce(a.i94bir, 0) >= 0 AS adult
    FROM arrival_feed a JOIN mode_codes mc ON coalesce(a.i94mode, 0) = mc.code
), q AS (
    SELECT *, air AND adult AS qualified FROM m
), firsts AS (
    SELECT cicid, min(_c0) AS first_c0 FROM q WHERE qualified GROUP BY cicid
)
SELECT CAST(trunc(i94yr) AS INTEGER) AS file_year, CAST(trunc(i94mon) AS INTEGER) AS file_month,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE NOT air) AS not_air,
       count(*) FILTER (WHERE air AND NOT adult) AS negative_age,
       count(*) FILTER (WHERE qualified AND _c0 <> f.first_c0) AS repeated,
       count(*) FILTER (WHERE qualified AND _c0 = f.first_c0) AS clean_rows
FROM q LEFT JOIN firsts f USING (cicid)
GROUP BY 1, 2
