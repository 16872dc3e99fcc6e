-- NULL, unknown and placeholder codes per coded arrival column.
WITH labelled AS (
    SELECT a.i94cit, a.i94res, a.i94port, a.i94visa, a.i94mode,
           c1.label AS cit_label, c2.label AS res_label, p.label AS port_label, v.label AS visa_label, m.label AS mode_label
    FROM arrival_feed a
    LEFT JOIN country_codes c1 ON a.i94cit = c1.code
    LEFT JOIN country_codes c2 ON a.i94res = c2.code
    LEFT JOIN port_codes p ON a.i94port = p.code
    LEFT JOIN visa_codes v ON a.i94visa = v.code
    LEFT JOIN mode_codes m ON a.i94mode = m.code
), pairs AS (
    SELECT 'i94cit' AS code_column, i94cit IS NULL AS null_code, cit_label AS label FROM labelled
    UNION ALL SELECT 'i94res', i94res IS NULL, res_label FROM labelled
    UNION ALL SELECT 'i94port', i94port IS NULL, port_label FROM labelled
    UNION ALL SELECT 'i94visa', i94visa IS NULL, visa_label FROM labelled
    UNION ALL SELECT 'i94mode', i94mode IS NULL, mode_label FROM labelled
)
SELECT code_column, count(*) AS rows,
       count(*) FILTER (WHERE null_code) AS null_codes,
       count(*) FILTER (WHERE NOT null_code AND label IS NULL) AS unknown_codes,
       count(*) FILTER (WHERE label LIKE 'INVALID:%' OR label LIKE 'Collapsed%' OR label LIKE 'No Country Code%'
                        OR label LIKE 'No PORT Code%' OR label IN ('No record', 'Not reported')) AS placeholder_labels
FROM pairs GROUP BY code_column
