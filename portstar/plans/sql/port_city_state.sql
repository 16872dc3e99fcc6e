-- Port labels split into a lower-case city and an upper-case state ('Nil' without a comma).
WITH p AS (SELECT code, label, string_split(label, ',') AS parts FROM port_codes)
SELECT code, label,
       lower(trim(parts[1], ' ')) AS city,
       CASE WHEN len(parts) < 2 THEN 'Nil' ELSE string_split(upper(trim(parts[2], ' ')), ' ')[1] END AS state
FROM p
