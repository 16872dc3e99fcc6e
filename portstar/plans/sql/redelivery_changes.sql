-- New, changed and unchanged records of the second delivery, per its file month.
WITH later AS (SELECT * FROM {clean_arrivals_later}),
first AS (SELECT * FROM {clean_arrivals})
SELECT l.i94year AS file_year, l.i94month AS file_month,
       CASE WHEN f.cicid IS NULL THEN 'new'
            WHEN (l.i94citizenship, l.i94resident, l.Visa, l.i94modeOfEntry, l.i94AddressTo, l.i94PortOfEntryCity,
                  l.i94PortOfEntryState, l.gender, l.arrivedate, l.departdate, l.i94year, l.i94month, l.i94birthyear,
                  l.i94age, l.fltno, l.airline, l.visatype, l.visapost, l.dtadfile, l.occup, l.entdepa, l.entdepd,
                  l.entdepu, l.matflag, l.dtaddto, l.insnum, l.admnum)
                 IS NOT DISTINCT FROM
                 (f.i94citizenship, f.i94resident, f.Visa, f.i94modeOfEntry, f.i94AddressTo, f.i94PortOfEntryCity,
                  f.i94PortOfEntryState, f.gender, f.arrivedate, f.departdate, f.i94year, f.i94month, f.i94birthyear,
                  f.i94age, f.fltno, f.airline, f.visatype, f.visapost, f.dtadfile, f.occup, f.entdepa, f.entdepd,
                  f.entdepu, f.matflag, f.dtaddto, f.insnum, f.admnum)
            THEN 'unchanged' ELSE 'changed' END AS status,
       count(*) AS records
FROM later l LEFT JOIN first f ON l.cicid = f.cicid
GROUP BY 1, 2, 3
