-- Port labels without a comma, with extra commas, or with a parsed state not two capitals.
WITH p AS (
    SELECT code, label, string_split(label, ',') AS parts, len(string_split(label, ',')) - 1 AS commas FROM port_codes
), s AS (
    SELECT code, label, commas, lower(trim(parts[1], ' ')) AS city,
           CASE WHEN commas = 0 THEN 'Nil' ELSE string_split(upper(trim(parts[2], ' ')), ' ')[1] END AS state
    FROM p
), i AS (
    SELECT code, label, city, state,
           concat_ws(',', CASE WHEN commas = 0 THEN 'no_comma' END, CASE WHEN commas > 1 THEN 'extra_comma' END,
                     CASE WHEN commas > 0 AND NOT regexp_full_match(state, '[A-Z]{2}') THEN 'irregular_state' END) AS issues
    FROM s
)
SELECT * FROM i WHERE issues <> ''
