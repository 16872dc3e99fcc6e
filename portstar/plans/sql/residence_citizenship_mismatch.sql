-- Arrivals whose residence label differs from citizenship, with the citizenship share.
WITH c AS (SELECT * FROM {clean_arrivals}),
totals AS (SELECT i94citizenship, count(*) AS n FROM c GROUP BY i94citizenship)
SELECT c.i94citizenship AS citizenship, c.i94resident AS resident, count(*) AS arrivals,
       count(*) / max(t.n) AS share
FROM c JOIN totals t ON c.i94citizenship = t.i94citizenship
WHERE c.i94citizenship <> c.i94resident
GROUP BY c.i94citizenship, c.i94resident
