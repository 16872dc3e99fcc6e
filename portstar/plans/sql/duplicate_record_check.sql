-- Record ids on more than one raw row.
SELECT cicid, count(*) AS duplicates FROM arrival_feed WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1
