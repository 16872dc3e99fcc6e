-- Traveller and date dimensions before and after adding the second delivery's new members.
WITH first AS (SELECT * FROM {clean_arrivals}),
later AS (SELECT * FROM {clean_arrivals_later}),
t AS (
    SELECT (SELECT count(*) FROM first) AS before,
           (SELECT count(DISTINCT cicid) FROM later WHERE cicid NOT IN (SELECT cicid FROM first)) AS added
),
d AS (
    SELECT (SELECT count(DISTINCT arrivedate) FROM first) AS before,
           (SELECT count(DISTINCT arrivedate) FROM later
             WHERE arrivedate IS NOT NULL
               AND arrivedate NOT IN (SELECT arrivedate FROM first WHERE arrivedate IS NOT NULL)) AS added
)
SELECT 'dim_tourist' AS dimension, before AS rows_before, added AS rows_added, before + added AS rows_after FROM t
UNION ALL SELECT 'dim_date', before, added, before + added FROM d
