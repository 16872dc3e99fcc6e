"""Fixed schemas of the raw feeds and code tables.

The feeds are bound to these schemas by column name, never by position, so a
file whose columns come in another order still loads correctly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    """Build a StructType from ``"name type, name type"`` text."""
    types = {
        "double": DoubleType(),
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "date": DateType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# The 29 columns of the border arrival feed, in file order.
ARRIVAL_FEED = _schema(
    "_c0 double, cicid double, i94yr double, i94mon double, i94cit double, "
    "i94res double, i94port string, arrdate double, i94mode double, i94addr string, "
    "depdate double, i94bir double, i94visa double, count double, dtadfile string, "
    "visapost string, occup string, entdepa string, entdepd string, entdepu string, "
    "matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string"
)

def _dated(feed: StructType) -> StructType:
    """A feed delivered day by day: a row id and the delivery's date take the place of ``_c0``."""
    return StructType([*_schema("row_id bigint, delivery_date date").fields, *feed.fields[1:]])


ARRIVAL_DAILY_FEED = _dated(ARRIVAL_FEED)

# The 16 text columns of the airport register.
AIRPORT_FEED = _schema(
    "_c0 string, ident string, type string, name string, elevation_ft string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, statecode string, latitude_deg string, "
    "longitude_deg string, coordinate string, geocode string"
)

AIRPORT_FEED_LATER = _dated(AIRPORT_FEED)

# City demography: one row per city and race group.
CITY_DEMOGRAPHY = _schema(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_of_veterans int, "
    "foreign_born int, average_household_size double, state_code string, "
    "race string, count double"
)

# Monthly mean land temperature per state.
STATE_TEMPERATURE = _schema(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, "
    "State string, Country string"
)

NUMERIC_CODES = _schema("code int, label string")
TEXT_CODES = _schema("code string, label string")

# The JSON arrival records carry the columns of the staging arrival table.
ARRIVAL_JSON = _schema("line_id bigint, body string")

CLEAN_ARRIVALS = _schema(
    "cicid double, i94citizenship string, i94resident string, Visa string, "
    "i94modeOfEntry string, i94AddressTo string, i94PortOfEntryCity string, "
    "i94PortOfEntryState string, gender string, arrivedate date, departdate date, "
    "i94year int, i94month int, i94birthyear int, i94age int, fltno string, "
    "airline string, visatype string, visapost string, dtadfile string, occup string, "
    "entdepa string, entdepd string, entdepu string, matflag string, dtaddto string, "
    "insnum string, admnum double"
)

CLEAN_AIRPORTS = _schema(
    "ident string, type string, name string, iso_country string, municipality string, "
    "gps_code string, iata_code string, local_code string, statecode string, "
    "latitude_deg string, longitude_deg string, coordinate string, geocode string, "
    "iso_region_state string, ElevationFt int, City string"
)

CLEAN_DEMOGRAPHY = _schema(
    "StateCode string, State string, MedianAge double, TotalPopulation bigint, "
    "NumberOfVeterans bigint, AverageHouseholdSize double, ForeignBorn bigint, "
    "FemalePopulation bigint, MalePopulation bigint"
)

CLEAN_TEMPERATURE = _schema(
    "id bigint, dt date, AverageTemperature double, "
    "AverageTemperatureUncertainty double, Country string, state string, year int"
)

# Staging arrival columns (the clean arrivals without the partition columns).
STAGING_ARRIVAL_COLUMNS = [
    f.name for f in CLEAN_ARRIVALS.fields if f.name not in ("i94year", "i94month")
]

# Columns of the staging arrival table that JSON records may carry.
JSON_ARRIVAL = _schema(
    "cicid double, i94citizenship string, i94resident string, Visa string, "
    "i94modeOfEntry string, i94AddressTo string, i94PortOfEntryCity string, "
    "i94PortOfEntryState string, gender string, arrivedate date, departdate date, "
    "i94birthyear int, i94age int, fltno string, airline string, visatype string, "
    "admnum double"
)


def schema_from_text(spec: str) -> StructType:
    """Public helper: parse ``"name type, ..."`` into a nullable StructType."""
    return _schema(spec)
