-- One raw row per record id (smallest _c0); rows without a record id pass once each.
SELECT * EXCLUDE (pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY _c0) AS pick FROM arrival_feed WHERE cicid IS NOT NULL
) WHERE pick = 1
UNION ALL
SELECT * FROM arrival_feed WHERE cicid IS NULL
