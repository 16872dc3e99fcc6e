-- Arrivals present beyond their admitted-until date as of 2017-06-30.
WITH c AS (
    SELECT cicid, arrivedate, departdate,
           CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS admitted_until
    FROM {clean_arrivals}
)
SELECT cicid, arrivedate, admitted_until, departdate,
       CAST(coalesce(departdate, DATE '2017-06-30') - admitted_until AS INTEGER) AS days_over
FROM c WHERE admitted_until IS NOT NULL AND coalesce(departdate, DATE '2017-06-30') > admitted_until
