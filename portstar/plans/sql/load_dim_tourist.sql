-- The traveller dimension: distinct traveller columns of clean arrivals.
SELECT DISTINCT cicid AS Tourist_id, gender, i94birthyear AS birthyear, i94citizenship AS citizenship,
       i94resident AS resident, i94age AS age, occup AS occupation, Visa, visatype,
       CAST(NULL AS VARCHAR) AS visapost, fltno AS flight_no, airline, insnum AS issuanceNum, admnum AS admissionNum
FROM {clean_arrivals}
