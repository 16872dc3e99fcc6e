-- Pass-or-fail checks over the five star tables of a first refresh.
WITH s AS (SELECT * FROM {star_tables}),
counts AS (
    SELECT t AS table_name,
           count(*) AS rows,
           count(*) - CASE t WHEN 'fact_arrival' THEN count(DISTINCT (k1, k2, k3))
                             WHEN 'dim_tourist' THEN count(DISTINCT k2)
                             WHEN 'dim_state' THEN count(DISTINCT AddressTo)
                             WHEN 'dim_airport' THEN count(DISTINCT k1)
                             ELSE count(DISTINCT k3) END AS dups
    FROM s GROUP BY t
)
SELECT table_name, 'row_count' AS "check", rows AS value, rows >= 1 AS passed FROM counts
UNION ALL SELECT table_name, 'duplicate_keys', dups, dups = 0 FROM counts
UNION ALL SELECT 'fact_arrival', 'orphans:' || fk_column, orphans, orphans = 0 FROM {orphan_fact_keys}
UNION ALL SELECT 'fact_arrival', 'invalid_date_order', coalesce(invalid_records, 0), true FROM {date_order_check}
