-- Row, NULL and distinct non-NULL counts of every raw arrival column.
SELECT '_c0' AS column_name, count(*) AS row_count, count(*) - count("_c0") AS null_count, count(DISTINCT "_c0") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'cicid' AS column_name, count(*) AS row_count, count(*) - count("cicid") AS null_count, count(DISTINCT "cicid") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94yr' AS column_name, count(*) AS row_count, count(*) - count("i94yr") AS null_count, count(DISTINCT "i94yr") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94mon' AS column_name, count(*) AS row_count, count(*) - count("i94mon") AS null_count, count(DISTINCT "i94mon") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94cit' AS column_name, count(*) AS row_count, count(*) - count("i94cit") AS null_count, count(DISTINCT "i94cit") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94res' AS column_name, count(*) AS row_count, count(*) - count("i94res") AS null_count, count(DISTINCT "i94res") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94port' AS column_name, count(*) AS row_count, count(*) - count("i94port") AS null_count, count(DISTINCT "i94port") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'arrdate' AS column_name, count(*) AS row_count, count(*) - count("arrdate") AS null_count, count(DISTINCT "arrdate") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94mode' AS column_name, count(*) AS row_count, count(*) - count("i94mode") AS null_count, count(DISTINCT "i94mode") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94addr' AS column_name, count(*) AS row_count, count(*) - count("i94addr") AS null_count, count(DISTINCT "i94addr") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'depdate' AS column_name, count(*) AS row_count, count(*) - count("depdate") AS null_count, count(DISTINCT "depdate") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94bir' AS column_name, count(*) AS row_count, count(*) - count("i94bir") AS null_count, count(DISTINCT "i94bir") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'i94visa' AS column_name, count(*) AS row_count, count(*) - count("i94visa") AS null_count, count(DISTINCT "i94visa") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'count' AS column_name, count(*) AS row_count, count(*) - count("count") AS null_count, count(DISTINCT "count") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'dtadfile' AS column_name, count(*) AS row_count, count(*) - count("dtadfile") AS null_count, count(DISTINCT "dtadfile") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'visapost' AS column_name, count(*) AS row_count, count(*) - count("visapost") AS null_count, count(DISTINCT "visapost") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'occup' AS column_name, count(*) AS row_count, count(*) - count("occup") AS null_count, count(DISTINCT "occup") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'entdepa' AS column_name, count(*) AS row_count, count(*) - count("entdepa") AS null_count, count(DISTINCT "entdepa") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'entdepd' AS column_name, count(*) AS row_count, count(*) - count("entdepd") AS null_count, count(DISTINCT "entdepd") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'entdepu' AS column_name, count(*) AS row_count, count(*) - count("entdepu") AS null_count, count(DISTINCT "entdepu") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'matflag' AS column_name, count(*) AS row_count, count(*) - count("matflag") AS null_count, count(DISTINCT "matflag") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'biryear' AS column_name, count(*) AS row_count, count(*) - count("biryear") AS null_count, count(DISTINCT "biryear") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'dtaddto' AS column_name, count(*) AS row_count, count(*) - count("dtaddto") AS null_count, count(DISTINCT "dtaddto") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'gender' AS column_name, count(*) AS row_count, count(*) - count("gender") AS null_count, count(DISTINCT "gender") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'insnum' AS column_name, count(*) AS row_count, count(*) - count("insnum") AS null_count, count(DISTINCT "insnum") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'airline' AS column_name, count(*) AS row_count, count(*) - count("airline") AS null_count, count(DISTINCT "airline") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'admnum' AS column_name, count(*) AS row_count, count(*) - count("admnum") AS null_count, count(DISTINCT "admnum") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'fltno' AS column_name, count(*) AS row_count, count(*) - count("fltno") AS null_count, count(DISTINCT "fltno") AS distinct_count FROM arrival_feed
UNION ALL SELECT 'visatype' AS column_name, count(*) AS row_count, count(*) - count("visatype") AS null_count, count(DISTINCT "visatype") AS distinct_count FROM arrival_feed
