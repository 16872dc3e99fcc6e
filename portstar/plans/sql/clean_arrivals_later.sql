-- Clean arrivals of the second delivery, by the same rules.
-- written in portable SQL over the raw feed and the four code tables.
WITH filled AS (
    SELECT *, coalesce(i94mode, 0) AS mode0, coalesce(i94bir, 0) AS age0, coalesce(biryear, 0) AS biryear0
    FROM arrival_feed_later
), qualified AS (
    SELECT f.*, m.label AS i94modeOfEntry
    FROM filled f JOIN mode_codes m ON f.mode0 = m.code
    WHERE m.label = 'Air' AND f.age0 >= 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY _c0) AS pick FROM qualified
), ports AS (
    SELECT code, label, string_split(label, ',') AS parts FROM port_codes
)
SELECT
    r.cicid,
    c1.label AS i94citizenship,
    c2.label AS i94resident,
    v.label AS Visa,
    r.i94modeOfEntry,
    string_split(coalesce(r.i94addr, 'Nil'), ' ')[1] AS i94AddressTo,
    lower(trim(p.parts[1], ' ')) AS i94PortOfEntryCity,
    CASE WHEN len(p.parts) < 2 THEN 'Nil'
         ELSE string_split(upper(trim(p.parts[2], ' ')), ' ')[1] END AS i94PortOfEntryState,
    coalesce(r.gender, 'Nil') AS gender,
    CASE WHEN r.arrdate IS NULL OR r.arrdate = 0 THEN NULL
         ELSE DATE '1960-01-01' + CAST(floor(r.arrdate) AS INTEGER) END AS arrivedate,
    CASE WHEN r.depdate IS NULL OR r.depdate = 0 THEN NULL
         ELSE DATE '1960-01-01' + CAST(floor(r.depdate) AS INTEGER) END AS departdate,
    CAST(trunc(r.i94yr) AS INTEGER) AS i94year,
    CAST(trunc(r.i94mon) AS INTEGER) AS i94month,
    CAST(trunc(r.biryear0) AS INTEGER) AS i94birthyear,
    CAST(trunc(r.age0) AS INTEGER) AS i94age,
    coalesce(r.fltno, 'Nil') AS fltno,
    coalesce(r.airline, 'Nil') AS airline,
    r.visatype,
    coalesce(r.visapost, 'Nil') AS visapost,
    coalesce(r.dtadfile, 'Nil') AS dtadfile,
    coalesce(r.occup, 'Nil') AS occup,
    coalesce(r.entdepa, 'Nil') AS entdepa,
    coalesce(r.entdepd, 'Nil') AS entdepd,
    coalesce(r.entdepu, 'Nil') AS entdepu,
    coalesce(r.matflag, 'Nil') AS matflag,
    coalesce(r.dtaddto, 'Nil') AS dtaddto,
    coalesce(r.insnum, 'Nil') AS insnum,
    r.admnum
FROM ranked r
JOIN country_codes c1 ON r.i94cit = c1.code
JOIN country_codes c2 ON r.i94res = c2.code
JOIN visa_codes v ON r.i94visa = v.code
JOIN ports p ON r.i94port = p.code
WHERE r.pick = 1
