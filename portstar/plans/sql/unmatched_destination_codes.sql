-- Destination codes of clean arrivals with no state demography, with arrivals and share.
WITH c AS (SELECT * FROM {clean_arrivals}),
d AS (SELECT DISTINCT StateCode FROM {clean_demography})
SELECT i94AddressTo AS AddressTo, count(*) AS arrivals, count(*) / (SELECT count(*) FROM c) AS share,
       coalesce(regexp_full_match(i94AddressTo, '[A-Z]{2}'), false) AS well_formed
FROM c WHERE i94AddressTo NOT IN (SELECT StateCode FROM d WHERE StateCode IS NOT NULL)
GROUP BY i94AddressTo
