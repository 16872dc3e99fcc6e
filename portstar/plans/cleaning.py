"""Cleaning jobs for the four raw feeds.

Each function takes raw DataFrames and returns the cleaned DataFrame; the
``write_*`` helpers persist them the way the warehouse expects.  The order
of the steps matters and follows the feed's rules: sentinels are filled
before decoding, and duplicates are removed after the mode and age filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    NIL,
    after_first,
    epoch_days_to_date,
    extract_keyed_value,
    split_city_state,
    split_token,
    to_double,
    to_int,
)
from ..operators.cleaning import (
    decode_codes,
    dedupe_by_key,
    fill_constants,
    first_by_unique_order,
    gather_first_by_unique_order,
    impute_mean,
    require_known_codes,
)
from ..operators.relational import BROADCAST_ROW_LIMIT
from ..sources import schemas
from ..sources.readers import Feeds

# Text columns of the arrival feed whose NULLs become 'Nil' (visatype stays NULL).
ARRIVAL_NIL_COLUMNS = [
    "i94addr", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu",
    "matflag", "dtaddto", "gender", "insnum", "airline", "fltno",
]
# Numeric columns of the arrival feed whose NULLs become 0.
ARRIVAL_ZERO_COLUMNS = ["i94mode", "i94bir", "biryear"]

ARRIVAL_PARTITIONS = ["i94year", "i94month"]
# The feed's own columns for them.
FILE_MONTH = ["i94yr", "i94mon"]
# Coded columns of air arrivals and the code table that decodes each.
DECODED_COLUMNS = [("i94cit", "country"), ("i94res", "country"), ("i94visa", "visa"), ("i94port", "port")]


@dataclass
class CodeTables:
    """The four code lists that decode the arrival feed.

    ``checked`` marks tables whose broadcast decision is already made (see
    :meth:`checked_for_broadcast`), so decoding adds no size checks of its own.
    """

    country: DataFrame
    port: DataFrame
    mode: DataFrame
    visa: DataFrame
    checked: bool = False

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> "CodeTables":
        return cls(feeds.country_codes(), feeds.port_codes(), feeds.mode_codes(), feeds.visa_codes())

    @property
    def broadcast_rows(self) -> int | None:
        """What to pass to ``decode_codes``: None once the decision is made."""
        return None if self.checked else BROADCAST_ROW_LIMIT

    def checked_for_broadcast(self, max_rows: int = BROADCAST_ROW_LIMIT) -> "CodeTables":
        """The same tables, each marked for broadcast when it holds at most
        ``max_rows`` rows; the four sizes are counted in one small job that
        reads at most ``max_rows + 1`` rows of each table."""
        names = ["country", "port", "mode", "visa"]
        counts = None
        for name in names:
            part = getattr(self, name).limit(max_rows + 1).select(F.lit(name).alias("table"))
            counts = part if counts is None else counts.unionByName(part)
        sizes = {r["table"]: r["n"] for r in counts.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
        tables = {
            n: (F.broadcast(getattr(self, n)) if sizes.get(n, 0) <= max_rows else getattr(self, n)) for n in names
        }
        return CodeTables(**tables, checked=True)


def qualify_arrivals(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """Fill the numbers' sentinels, decode the mode and keep air arrivals with age >= 0.

    An unknown mode fails the job.  A NULL mode counts as 0 ('No record')
    and a NULL age as 0, so an unknown age survives the filter.
    """
    filled = fill_constants(raw, {c: 0.0 for c in ARRIVAL_ZERO_COLUMNS})
    with_mode = decode_codes(filled, "i94mode", codes.mode, "i94modeOfEntry", broadcast_rows=codes.broadcast_rows)
    return with_mode.where((F.col("i94modeOfEntry") == "Air") & (F.col("i94bir") >= 0))


def decode_and_type(qualified: DataFrame, codes: CodeTables, on_missing: str = "error") -> DataFrame:
    """Fill the texts' sentinels, decode citizenship, residence, visa and port, split
    the port label, convert the day counts to dates and the numbers to integers."""
    df = fill_constants(qualified, {c: NIL for c in ARRIVAL_NIL_COLUMNS})
    df = decode_codes(df, "i94cit", codes.country, "i94citizenship", on_missing, broadcast_rows=codes.broadcast_rows)
    df = decode_codes(df, "i94res", codes.country, "i94resident", on_missing, broadcast_rows=codes.broadcast_rows)
    df = decode_codes(df, "i94visa", codes.visa, "Visa", on_missing, broadcast_rows=codes.broadcast_rows)
    df = decode_codes(df, "i94port", codes.port, "_port_label", on_missing, broadcast_rows=codes.broadcast_rows)
    city, state = split_city_state("_port_label")
    return df.select(
        "_c0",
        "cicid",
        "i94citizenship",
        "i94resident",
        "Visa",
        "i94modeOfEntry",
        split_token("i94addr", " ", 0).alias("i94AddressTo"),
        city.alias("i94PortOfEntryCity"),
        F.coalesce(state, F.lit(NIL)).alias("i94PortOfEntryState"),
        "gender",
        epoch_days_to_date("arrdate").alias("arrivedate"),
        epoch_days_to_date("depdate").alias("departdate"),
        to_int("i94yr").alias("i94year"),
        to_int("i94mon").alias("i94month"),
        to_int("biryear").alias("i94birthyear"),
        to_int("i94bir").alias("i94age"),
        "fltno",
        "airline",
        "visatype",
        "visapost",
        "dtadfile",
        "occup",
        "entdepa",
        "entdepd",
        "entdepu",
        "matflag",
        "dtaddto",
        "insnum",
        "admnum",
    )


def clean_arrivals_with_c0(raw: DataFrame, codes: CodeTables, on_missing: str = "error") -> DataFrame:
    """Clean arrivals keeping the raw row index ``_c0`` (for incremental merges)."""
    typed = decode_and_type(qualify_arrivals(raw, codes), codes, on_missing)
    return first_by_unique_order(typed, ["cicid"], "_c0")


def clean_arrivals(raw: DataFrame, codes: CodeTables, on_missing: str = "error") -> DataFrame:
    """One decoded, typed air-arrival row per record id (smallest ``_c0`` wins)."""
    return clean_arrivals_with_c0(raw, codes, on_missing).select(*schemas.CLEAN_ARRIVALS.fieldNames())


def clean_arrivals_by_month(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """As :func:`clean_arrivals`, with the rows gathered by file month, ready for a write partitioned by it.

    The rows move as they were delivered, with codes instead of labels, and are
    decoded where they arrive.  An unknown code fails the job before that, also
    on a row that is not the first of its record id.
    """
    # Whole numbers, as Spark would shuffle rows gathered by floating-point columns once more.
    qualified = qualify_arrivals(raw, codes).withColumns({c: to_int(c) for c in FILE_MONTH})
    known = qualified
    for col, table in DECODED_COLUMNS:
        known = require_known_codes(known, col, getattr(codes, table), broadcast_rows=codes.broadcast_rows)
    chosen = gather_first_by_unique_order(
        known, qualified.select("cicid", "_c0", *FILE_MONTH), ["cicid"], "_c0", FILE_MONTH
    )
    return decode_and_type(chosen, codes).select(*schemas.CLEAN_ARRIVALS.fieldNames())


def clean_small_delivery(raw: DataFrame, codes: CodeTables) -> DataFrame:
    """As :func:`clean_arrivals_by_month` for a delivery of which many are cleaned in turn.

    The rows are decoded before they move, so each code list is sent to the tasks
    once and not again for the check of unknown codes.
    """
    qualified = qualify_arrivals(raw, codes)
    months = [to_int(c).alias(name) for c, name in zip(FILE_MONTH, ARRIVAL_PARTITIONS)]
    chosen = gather_first_by_unique_order(
        decode_and_type(qualified, codes), qualified.select("cicid", "_c0", *months), ["cicid"], "_c0", ARRIVAL_PARTITIONS
    )
    return chosen.select(*schemas.CLEAN_ARRIVALS.fieldNames())


def clean_airports(raw: DataFrame) -> DataFrame:
    """One airport per extracted city name.

    Keeps the first row of each ident (by numeric ``_c0``), extracts the city
    from ``geocode``, then keeps the smallest ident of each city.  Airports
    without a city therefore collapse into one ``'Nil'`` row.
    """
    typed = airport_attributes(dedupe_by_key(raw, ["ident"], [to_double("_c0"), "_c0"]))
    return dedupe_by_key(typed, ["City"], ["ident"]).select(*schemas.CLEAN_AIRPORTS.fieldNames())


def airport_attributes(raw: DataFrame, *carried: str) -> DataFrame:
    """Register rows with sentinels filled, elevation as a number, and region state and city extracted."""
    return raw.select(
        *carried,
        "ident",
        "type",
        "name",
        "iso_country",
        F.coalesce("municipality", F.lit(NIL)).alias("municipality"),
        F.coalesce("gps_code", F.lit(NIL)).alias("gps_code"),
        F.coalesce("iata_code", F.lit(NIL)).alias("iata_code"),
        F.coalesce("local_code", F.lit(NIL)).alias("local_code"),
        "statecode",
        "latitude_deg",
        "longitude_deg",
        "coordinate",
        "geocode",
        F.upper(after_first("iso_region", "-")).alias("iso_region_state"),
        F.coalesce(to_int("elevation_ft"), F.lit(0)).alias("ElevationFt"),
        extract_keyed_value("geocode").alias("City"),
    )


# Demography columns: raw name -> output name, in output order.
DEMOGRAPHY_RENAMES = {
    "city": "City",
    "state": "State",
    "median_age": "MedianAge",
    "male_population": "MalePopulation",
    "female_population": "FemalePopulation",
    "total_population": "TotalPopulation",
    "number_of_veterans": "NumberOfVeterans",
    "foreign_born": "ForeignBorn",
    "average_household_size": "AverageHouseholdSize",
    "state_code": "StateCode",
    "race": "Race",
}
IMPUTED_DEMOGRAPHY = [
    "MalePopulation", "FemalePopulation", "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize",
]


def normalise_demography(raw: DataFrame) -> DataFrame:
    """Camel-case names, lower-case city and state, upper-case the code, drop count."""
    df = raw.select(*[F.col(k).alias(v) for k, v in DEMOGRAPHY_RENAMES.items()])
    return df.withColumns(
        {
            "City": F.lower("City"),
            "State": F.lower("State"),
            "StateCode": F.upper("StateCode"),
        }
    )


def impute_city_means(raw: DataFrame) -> DataFrame:
    """City rows with gaps filled by means over complete rows (one row per input row)."""
    return impute_mean(normalise_demography(raw), IMPUTED_DEMOGRAPHY)


def one_row_per_city(df: DataFrame) -> DataFrame:
    """Reduce normalised demography to one row per city: the smallest race, NULL last."""
    return dedupe_by_key(df, ["City", "State", "StateCode"], [F.col("Race").asc_nulls_last()])


def roll_up_states(cities: DataFrame) -> DataFrame:
    """Sum the counts and average median age and household size per state."""
    return cities.groupBy("StateCode", "State").agg(
        F.avg("MedianAge").alias("MedianAge"),
        F.sum("TotalPopulation").cast("bigint").alias("TotalPopulation"),
        F.sum("NumberOfVeterans").cast("bigint").alias("NumberOfVeterans"),
        F.avg("AverageHouseholdSize").alias("AverageHouseholdSize"),
        F.sum("ForeignBorn").cast("bigint").alias("ForeignBorn"),
        F.sum("FemalePopulation").cast("bigint").alias("FemalePopulation"),
        F.sum("MalePopulation").cast("bigint").alias("MalePopulation"),
    )


def clean_demography(raw: DataFrame, one_per_city: bool = False) -> DataFrame:
    """Impute city gaps and roll city rows up to one row per state.

    By default a city counts once per race row (and an exact repeat counts
    again), as the feed has always been summed; ``one_per_city`` reduces the
    rows to one per city before imputing and summing.
    """
    cities = normalise_demography(raw)
    if one_per_city:
        cities = one_row_per_city(cities)
    return roll_up_states(impute_mean(cities, IMPUTED_DEMOGRAPHY))


def clean_temperature(raw: DataFrame) -> DataFrame:
    """United States readings with a value, a lower-case state, a year and an id."""
    kept = raw.where((F.col("Country") == "United States") & F.col("AverageTemperature").isNotNull())
    return kept.select(
        F.monotonically_increasing_id().alias("id"),
        "dt",
        "AverageTemperature",
        "AverageTemperatureUncertainty",
        "Country",
        F.lower("State").alias("state"),
        F.year("dt").alias("year"),
    )


def port_city_state(ports: DataFrame) -> DataFrame:
    """Every port code with its label split into city and state."""
    city, state = split_city_state("label")
    return ports.select("code", "label", city.alias("city"), state.alias("state"))
