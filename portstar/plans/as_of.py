"""What was known on a day: airport versions, latest temperatures and visitors present."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import date_key, key_date, to_double
from ..operators.cleaning import dedupe_by_key
from ..operators.dated import RUN_DATE
from ..operators.keys import row_id
from . import cleaning, star

VERSION_ATTRIBUTES = [*star.AIRPORT_ATTRIBUTES, "City"]


def airport_versions(register: DataFrame, later: DataFrame) -> DataFrame:
    """Every state of every airport, with the days from and until which it held.

    ``register`` is the first, undated delivery and ``later`` holds dated ones.
    Within a delivery the first row of an ident counts.  A delivery opens a new
    version only if it changes a cleaned attribute, also when it returns to
    older values; an airport that a delivery leaves out stays as it was.

    ``valid_from`` is NULL for the first delivery, and ``valid_to``, the day on
    which the next version begins, is NULL for the current version.
    """
    first = dedupe_by_key(register, ["ident"], [to_double("_c0"), "_c0"]).withColumn(RUN_DATE, F.lit(None).cast("date"))
    dated = dedupe_by_key(later, ["ident", RUN_DATE], ["row_id"])
    states = cleaning.airport_attributes(first, RUN_DATE).unionByName(cleaning.airport_attributes(dated, RUN_DATE))
    in_order = Window.partitionBy("ident").orderBy(F.col(RUN_DATE).asc_nulls_first())
    values = F.struct(*VERSION_ATTRIBUTES)
    opened = states.withColumns(
        {"_before": F.lag(values).over(in_order), "_first": F.row_number().over(in_order) == 1, "_now": values}
    ).where(F.col("_first") | ~F.col("_before").eqNullSafe(F.col("_now")))
    following = F.lead(RUN_DATE).over(in_order)
    versions = opened.withColumn("valid_to", following).select(
        F.col("ident").alias("airport_code"),
        *VERSION_ATTRIBUTES,
        F.col(RUN_DATE).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return row_id(versions, "airport_id").select("airport_id", *versions.columns)


def airports_as_of(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Every fact row with the airport of its port city as it was on the arrival date.

    Of several airports in a city the smallest code counts.  The versions are
    compared with the distinct pairs of port and date, not with every arrival.
    """
    visits = fact.select("portOfEntryCity", "arrivedate_id").where(F.col("arrivedate_id").isNotNull()).distinct()
    day = key_date("arrivedate_id")
    found = visits.join(
        versions,
        (F.col("portOfEntryCity") == F.lower("City"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
        & (F.col("valid_to").isNull() | (day < F.col("valid_to"))),
    )
    details = F.struct(
        "airport_code", F.col("name").alias("airport_name"), F.col("type").alias("airport_type"), "ElevationFt", "valid_from"
    )
    chosen = found.groupBy("portOfEntryCity", "arrivedate_id").agg(F.min_by(details, "airport_code").alias("airport"))
    joined = fact.join(chosen, ["portOfEntryCity", "arrivedate_id"], "left")
    return joined.select("Tourist_id", "arrivedate_id", "portOfEntryCity", "airport.*")


def latest_temperature(clean: DataFrame, clean_temperature: DataFrame) -> DataFrame:
    """Every arrival date with the mean temperature of the last day read by then.

    Dates and readings are reduced to one row for each day first.  The window
    then runs over days of the calendar, a few hundred for a year, however many
    arrivals there are.
    """
    dates = clean.where(F.col("arrivedate").isNotNull()).select(F.col("arrivedate").alias("day")).distinct()
    readings = star.temperature_by_date(clean_temperature).where(F.col("dt").isNotNull())
    known = readings.select(
        F.col("dt").alias("day"),
        F.struct(F.col("dt").alias("reading_date"), "AverageTemperature", "AverageTemperatureUncertainty").alias("reading"),
    )
    both = dates.join(known, "day", "full").join(dates.withColumn("_arrival", F.lit(True)), "day", "left")
    latest = F.last("reading", ignorenulls=True).over(Window.orderBy("day"))
    return (
        both.withColumn("reading", latest)
        .where("_arrival")
        .select(date_key("day").alias("arrivedate_id"), "reading.*")
    )


def visitors_present(clean: DataFrame) -> DataFrame:
    """Visitors present on every day in every destination, both end days of a stay included.

    Arrivals add one and departures take one away on the following day; the
    changes are summed for each state and day before anything is sorted.  Rows
    without an arrival date or with an earlier departure are left out, and an
    open stay lasts to the last day reported, that of the latest arrival.
    """
    stays = clean.where(
        F.col("arrivedate").isNotNull() & (F.col("departdate").isNull() | (F.col("departdate") >= F.col("arrivedate")))
    ).select(F.col("i94AddressTo").alias("state"), "arrivedate", "departdate")
    last = stays.select(F.max("arrivedate")).scalar()
    change = F.array(
        F.struct(F.col("arrivedate").alias("day"), F.lit(1).alias("n")),
        F.struct(F.date_add("departdate", 1).alias("day"), F.lit(-1).alias("n")),
    )
    changes = stays.select("state", F.inline(change)).where(F.col("day").isNotNull())
    changes = changes.groupBy("state", "day").agg(F.sum("n").alias("n")).where(F.col("day") <= last)
    in_order = Window.partitionBy("state").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), last)
    spans = changes.select("state", "day", until.alias("until"), F.sum("n").over(in_order).alias("present"))
    return spans.where(F.col("present") > 0).select(
        F.explode(F.sequence("day", "until")).alias("day"), "state", "present"
    )
