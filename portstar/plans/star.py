"""Star-schema builders: four dimensions and the arrival fact.

Dimensions hold only members that occur in the arrivals.  Each builder takes
the distinct keys first and only then joins the attributes, so the join
works on one row per member rather than one per arrival.  Lookup sides are
joined without hints: adaptive execution turns the join into a broadcast
when the runtime size of the aggregated side is small, and keeps a shuffle
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import calendar_parts, date_key
from ..operators.cleaning import dedupe_by_key
from ..operators.keys import identity_key
from ..operators.tables import LAYOUT_KEY, write_clustered

FACT_COLUMNS = [
    "arrive_id", "Tourist_id", "arrivedate_id", "AddressTo", "portOfEntryCity", "departdate",
    "arrivalFlag", "departureFlag", "updateFlag", "matchFlag", "admittedDate",
]
FACT_KEY = ["Tourist_id", "arrivedate_id"]


def dim_tourist(clean: DataFrame) -> DataFrame:
    """One traveller row per record id.

    Clean arrivals hold one row per ``cicid`` and ``Tourist_id`` is that id,
    so every projected row is already distinct; no shuffle is spent on
    proving it.  ``visapost`` is declared by the table but never loaded, so
    it is NULL.
    """
    return clean.select(*traveller_columns())


def traveller_columns() -> list[Column]:
    """The traveller dimension's columns, from those of the clean arrivals."""
    return [
        F.col("cicid").alias("Tourist_id"),
        F.col("gender"),
        F.col("i94birthyear").alias("birthyear"),
        F.col("i94citizenship").alias("citizenship"),
        F.col("i94resident").alias("resident"),
        F.col("i94age").alias("age"),
        F.col("occup").alias("occupation"),
        F.col("Visa"),
        F.col("visatype"),
        F.lit(None).cast("string").alias("visapost"),
        F.col("fltno").alias("flight_no"),
        F.col("airline"),
        F.col("insnum").alias("issuanceNum"),
        F.col("admnum").alias("admissionNum"),
    ]


def temperature_by_date(clean_temperature: DataFrame) -> DataFrame:
    """Mean temperature and uncertainty per reading date over all states."""
    return clean_temperature.groupBy("dt").agg(
        F.avg("AverageTemperature").alias("AverageTemperature"),
        F.avg("AverageTemperatureUncertainty").alias("AverageTemperatureUncertainty"),
    )


def _date_members(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("arrivedate").isNotNull()).select("arrivedate").distinct()


def _date_columns(date_col: str = "arrivedate") -> list[Column]:
    parts = calendar_parts(date_col)
    return [date_key(date_col).alias("arrivedate_id")] + [parts[k].alias(k) for k in parts]


def dim_date(clean: DataFrame, clean_temperature: DataFrame, one_per_date: bool = True) -> DataFrame:
    """One row per arrival date with calendar parts and that day's temperature.

    With ``one_per_date`` (the default) the temperature is the mean over all
    readings of that date.  ``one_per_date=False`` reproduces the old
    warehouse join, which attached every distinct reading separately and so
    gave a date one row per distinct reading.
    """
    dates = _date_members(clean)
    if one_per_date:
        temps = temperature_by_date(clean_temperature)
        joined = dates.join(temps, dates["arrivedate"] == temps["dt"], "left")
        return joined.select(*_date_columns(), "AverageTemperature", "AverageTemperatureUncertainty")
    readings = clean_temperature.select("dt", "AverageTemperature", "AverageTemperatureUncertainty")
    joined = dates.join(readings, dates["arrivedate"] == readings["dt"], "left")
    return joined.select(*_date_columns(), "AverageTemperature", "AverageTemperatureUncertainty").distinct()


def dim_state(clean: DataFrame, demography: DataFrame) -> DataFrame:
    """Each distinct destination code with the matching state's demography.

    The match is exact and case-sensitive; unmatched codes, ``'Nil'``
    included, keep NULL attributes.  A code matching several demography rows
    yields one row per match.
    """
    codes = clean.select(F.col("i94AddressTo").alias("AddressTo")).distinct()
    joined = codes.join(demography, codes["AddressTo"] == demography["StateCode"], "left")
    return joined.select(
        "AddressTo",
        "StateCode",
        "State",
        "MedianAge",
        F.col("MalePopulation").cast("bigint").alias("MalePopulation"),
        F.col("FemalePopulation").cast("bigint").alias("FemalePopulation"),
        F.col("TotalPopulation").cast("bigint").alias("TotalPopulation"),
        F.col("NumberOfVeterans").cast("bigint").alias("NumberOfVeterans"),
        F.col("ForeignBorn").cast("bigint").alias("ForeignBorn"),
        "AverageHouseholdSize",
    )


AIRPORT_ATTRIBUTES = [
    "gps_code", "iata_code", "local_code", "name", "type", "iso_country", "municipality",
    "statecode", "ElevationFt",
]
DIM_AIRPORT_COLUMNS = ["airport_id", "airport_code", "portOfEntryCity", *AIRPORT_ATTRIBUTES]


def dim_airport(clean: DataFrame, airports: DataFrame, match_on: str = "city") -> DataFrame:
    """Each distinct port city with the matching airport's attributes and a key.

    ``match_on="city"`` matches the airport whose lower-cased City equals
    the port city (the smallest ident when several share it).
    ``match_on="statecode"`` reproduces the old warehouse join, which
    compared the airport's state code with the port city and so kept every
    airport of an equal code.  ``airport_id`` runs from 0 to n-1.
    """
    ports = clean.select(F.col("i94PortOfEntryCity").alias("portOfEntryCity")).distinct()
    attrs = airports.select(F.col("ident").alias("airport_code"), "City", *AIRPORT_ATTRIBUTES)
    if match_on == "city":
        attrs = dedupe_by_key(
            attrs.withColumn("_city", F.lower("City")), ["_city"], ["airport_code"]
        )
        joined = ports.join(attrs, ports["portOfEntryCity"] == attrs["_city"], "left")
        members = joined.select("airport_code", "portOfEntryCity", *AIRPORT_ATTRIBUTES)
    elif match_on == "statecode":
        joined = ports.join(attrs, ports["portOfEntryCity"] == attrs["statecode"], "left")
        members = joined.select("airport_code", "portOfEntryCity", *AIRPORT_ATTRIBUTES).distinct()
    else:
        raise ValueError(f"match_on must be 'city' or 'statecode', not {match_on!r}")
    keyed = identity_key(members, "airport_id", ["portOfEntryCity", "airport_code"])
    return keyed.select(*DIM_AIRPORT_COLUMNS)


def fact_candidates(clean: DataFrame) -> DataFrame:
    """Fact rows (without ``arrive_id``) from clean arrivals.

    The rows carry the record id, and clean arrivals hold one row per id,
    so they are distinct as projected.
    """
    return clean.select(*fact_columns())


def fact_columns() -> list[Column]:
    """The fact's columns but for ``arrive_id``, from those of the clean arrivals."""
    return [
        F.col("cicid").alias("Tourist_id"),
        date_key("arrivedate").alias("arrivedate_id"),
        F.col("i94AddressTo").alias("AddressTo"),
        F.col("i94PortOfEntryCity").alias("portOfEntryCity"),
        F.col("departdate"),
        F.col("entdepa").alias("arrivalFlag"),
        F.col("entdepd").alias("departureFlag"),
        F.col("entdepu").alias("updateFlag"),
        F.col("matflag").alias("matchFlag"),
        F.col("dtaddto").alias("admittedDate"),
    ]


def new_fact_rows(candidates: DataFrame, existing: DataFrame | None, bucket: Column | None = None) -> DataFrame:
    """Candidates whose key the fact lacks, with ``arrive_id`` above the largest.

    Keys compare NULL-safely, because an arrival date can be NULL.  The ids
    of the new rows continue from one past the largest existing id (0 on an
    empty table); the starting value is a scalar subquery, computed once.
    Whether the fact is empty is checked by reading at most one row.  The rows
    leave gathered by ``bucket``, if given.
    """
    order = [c for c in FACT_COLUMNS if c != "arrive_id"]
    if existing is None or existing.isEmpty():
        # A first load needs neither the anti-join shuffle nor the max scan.
        fresh, start = candidates, F.lit(0)
    else:
        cond = (candidates["Tourist_id"].eqNullSafe(existing["Tourist_id"])) & (
            candidates["arrivedate_id"].eqNullSafe(existing["arrivedate_id"])
        )
        fresh = candidates.join(existing.select(*FACT_KEY), cond, "left_anti")
        start = F.coalesce(existing.select(F.max("arrive_id") + 1).scalar(), F.lit(0))
    return identity_key(fresh, "arrive_id", order, start=start, bucket=bucket).select(*FACT_COLUMNS)


def fact_arrival(clean: DataFrame, existing: DataFrame | None = None, bucket: Column | None = None) -> DataFrame:
    """New fact rows for ``clean`` given the fact rows already loaded."""
    return new_fact_rows(fact_candidates(clean), existing, bucket)


def write_clustered_pair(
    spark, fact: DataFrame, tourist: DataFrame, root: str, suffix: str, buckets: int
) -> None:
    """Save the fact and traveller tables bucketed alike on ``Tourist_id``.

    With equal bucket counts on the join key, joining the two tables reads
    matching buckets side by side and shuffles neither; the fact is also
    sorted by arrival date within each bucket, so date filters skip row
    groups by their statistics.
    """
    write_clustered(spark, fact, f"fact_arrival_{suffix}", f"{root}/fact_arrival_clustered", ["Tourist_id"], buckets, ["arrivedate_id"])
    write_clustered(spark, tourist, f"dim_tourist_{suffix}", f"{root}/dim_tourist_clustered", ["Tourist_id"], buckets)


DETAIL_COLUMNS = [
    "Tourist_id", "arrivedate_id", "departdate", "AddressTo", "portOfEntryCity", "arrivalFlag", "departureFlag",
    "updateFlag", "matchFlag", "admittedDate", "gender", "birthyear", "age", "citizenship", "resident", "Visa",
    "visatype", "airline", "year", "month", "weekday", "AverageTemperature", "State", "MedianAge", "TotalPopulation",
    "ForeignBorn", "airport_code", "airport_name", "airport_type", "ElevationFt",
]


def arrival_details(
    fact: DataFrame, tourist: DataFrame, date: DataFrame, state: DataFrame, airport: DataFrame
) -> DataFrame:
    """Every fact row with the details that its four keys refer to, NULL where a key matches nothing.

    The two large tables share their layout, so a merge join reads matching
    buckets side by side.  The other three hold one row for each date, state or
    port and follow without a hint.  Of several states with one code, the first
    by name counts.
    """
    states = dedupe_by_key(state, ["AddressTo"], [F.col("State").asc_nulls_last()])
    airports = airport.select(
        "portOfEntryCity", "airport_code", F.col("name").alias("airport_name"), F.col("type").alias("airport_type"), "ElevationFt"
    )
    with_traveller = join_by_layout(fact, tourist)
    joined = with_traveller.join(date, "arrivedate_id", "left").join(states, "AddressTo", "left")
    return joined.join(airports, "portOfEntryCity", "left").select(*DETAIL_COLUMNS)


def join_by_layout(fact: DataFrame, tourist: DataFrame) -> DataFrame:
    """Fact rows with their travellers, joined where they lie.

    Both tables carry the key of their layout.  Equal ids have equal keys; the
    ids themselves are compared in a form that Spark does not add to the keys.
    """
    there = tourist.withColumnsRenamed({"Tourist_id": "_traveller", LAYOUT_KEY: "_there"})
    same = (
        (fact[LAYOUT_KEY] == there["_there"])
        & ~(fact["Tourist_id"] < there["_traveller"])
        & ~(fact["Tourist_id"] > there["_traveller"])
    )
    return fact.join(there.hint("merge"), same, "left").drop("_traveller", "_there", LAYOUT_KEY)
