-- Fact rows (without the generated arrive_id) derived from clean arrivals.
SELECT DISTINCT
    cicid AS Tourist_id,
    strftime(arrivedate, '%Y-%m-%d') AS arrivedate_id,
    i94AddressTo AS AddressTo,
    i94PortOfEntryCity AS portOfEntryCity,
    departdate,
    entdepa AS arrivalFlag,
    entdepd AS departureFlag,
    entdepu AS updateFlag,
    matflag AS matchFlag,
    dtaddto AS admittedDate
FROM {clean_arrivals}
