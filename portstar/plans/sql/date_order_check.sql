-- Fact rows whose arrival date is later than their departure date.
SELECT CAST(sum(CASE WHEN CAST(arrivedate_id AS DATE) > departdate THEN 1 ELSE 0 END) AS BIGINT) AS invalid_records
FROM {fact_arrival}
