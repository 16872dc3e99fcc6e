-- The incrementally cleaned dataset ends equal to the batch clean arrivals.
SELECT * FROM {clean_arrivals}
