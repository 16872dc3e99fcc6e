"""Analytical reports over the cleaned arrivals and the star tables.

Every report aggregates first and joins or windows afterwards, so the
shuffles carry partial aggregates (one row per group and task) rather than
arrivals.  A port that receives a large share of all arrivals therefore
costs no more than any other once the map-side aggregation has run.
Windows only ever run over aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import NIL, parse_mmddyyyy, weekday_sunday0
from ..operators.relational import share_of_total, share_within

PORT = "i94PortOfEntryCity"


def _count(name: str = "arrivals") -> Column:
    return F.count(F.lit(1)).alias(name)


def _dated(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("arrivedate").isNotNull())


def residence_citizenship_mismatch(clean: DataFrame) -> DataFrame:
    """Arrivals whose residence label differs from their citizenship, by pair.

    ``share`` divides by all arrivals of the same citizenship.
    """
    totals = clean.groupBy(F.col("i94citizenship").alias("citizenship")).agg(_count("_all"))
    pairs = (
        clean.where(F.col("i94citizenship") != F.col("i94resident"))
        .groupBy(F.col("i94citizenship").alias("citizenship"), F.col("i94resident").alias("resident"))
        .agg(_count())
    )
    return pairs.join(totals, "citizenship").select(
        "citizenship", "resident", "arrivals", (F.col("arrivals") / F.col("_all")).alias("share")
    )


def port_destination_flows(clean: DataFrame) -> DataFrame:
    """Arrivals from each port city to each destination, with the port's share."""
    flows = clean.groupBy(F.col(PORT).alias("port_city"), F.col("i94AddressTo").alias("AddressTo")).agg(_count())
    return flows.select("port_city", "AddressTo", "arrivals", share_within("arrivals", "port_city").alias("share"))


def monthly_arrivals_by_state(clean: DataFrame) -> DataFrame:
    """Monthly arrivals per destination with the travellers' mean age."""
    return (
        _dated(clean)
        .groupBy(
            F.year("arrivedate").alias("year"), F.month("arrivedate").alias("month"),
            F.col("i94AddressTo").alias("AddressTo"),
        )
        .agg(_count(), F.avg("i94age").alias("mean_age"))
    )


def _monthly_port_counts(clean: DataFrame) -> DataFrame:
    return (
        _dated(clean)
        .groupBy(F.year("arrivedate").alias("year"), F.month("arrivedate").alias("month"), F.col(PORT).alias("port_city"))
        .agg(_count())
    )


def port_monthly_traffic(clean: DataFrame) -> DataFrame:
    """Monthly arrivals per port city and the port's share of the month."""
    counts = _monthly_port_counts(clean)
    return counts.select("year", "month", "port_city", "arrivals", share_within("arrivals", "year", "month").alias("share"))


def top_ports_per_month(clean: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest port cities of each month (ties by name)."""
    counts = _monthly_port_counts(clean)
    w = Window.partitionBy("year", "month").orderBy(F.desc("arrivals"), F.asc("port_city"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("year", "month", "rank", "port_city", "arrivals")


def citizenship_visa_mix(clean: DataFrame) -> DataFrame:
    """Arrivals by citizenship label and visa, with the share of the citizenship."""
    mix = clean.groupBy(F.col("i94citizenship").alias("citizenship"), "Visa").agg(_count())
    return mix.select("citizenship", "Visa", "arrivals", share_within("arrivals", "citizenship").alias("share"))


def stay_days() -> Column:
    return F.datediff("departdate", "arrivedate")


def _closed_stay() -> Column:
    return F.col("arrivedate").isNotNull() & F.col("departdate").isNotNull() & (F.col("departdate") >= F.col("arrivedate"))


def stay_length_by_visa(clean: DataFrame) -> DataFrame:
    """Stay statistics per visa category and class, with open and reversed stays."""
    closed = _closed_stay()
    return clean.groupBy("Visa", "visatype").agg(
        _count(),
        F.count_if(closed).alias("closed_stays"),
        F.avg(F.when(closed, stay_days())).alias("mean_stay_days"),
        F.max(F.when(closed, stay_days())).cast("int").alias("max_stay_days"),
        F.count_if(F.col("arrivedate").isNotNull() & F.col("departdate").isNull()).alias("open_stays"),
        F.count_if(F.col("departdate") < F.col("arrivedate")).alias("reversed_stays"),
    )


def overstay_candidates(clean: DataFrame, as_of: dt.date = dt.date(2017, 6, 30)) -> DataFrame:
    """Arrivals that left, or are still present, after their admitted-until date."""
    admitted = parse_mmddyyyy("dtaddto")
    until = F.coalesce(F.col("departdate"), F.lit(as_of))
    rows = clean.select("cicid", "arrivedate", admitted.alias("admitted_until"), "departdate")
    over = rows.where(F.col("admitted_until").isNotNull() & (until > F.col("admitted_until")))
    return over.select(
        "cicid", "arrivedate", "admitted_until", "departdate",
        F.datediff(until, F.col("admitted_until")).alias("days_over"),
    )


def airline_share_by_port(clean: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` carriers of each port city with their share of the port."""
    counts = (
        clean.where(F.col("airline") != NIL)
        .groupBy(F.col(PORT).alias("port_city"), "airline")
        .agg(_count())
    )
    w = Window.partitionBy("port_city").orderBy(F.desc("arrivals"), F.asc("airline"))
    ranked = counts.select(
        "port_city", "airline", "arrivals",
        F.row_number().over(w).alias("rank"),
        share_within("arrivals", "port_city").alias("share"),
    )
    return ranked.where(F.col("rank") <= top).select("port_city", "rank", "airline", "arrivals", "share")


def age_gender_profile(clean: DataFrame) -> DataFrame:
    """Arrivals by ten-year age band and gender, with the share of all arrivals."""
    band = (F.floor(F.col("i94age") / 10) * 10).cast("int")
    counts = clean.groupBy(band.alias("age_band"), "gender").agg(_count())
    return counts.select("age_band", "gender", "arrivals", share_of_total("arrivals", clean).alias("share"))


def _days_in_span(clean: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest arrival date."""
    span = _dated(clean).agg(F.min("arrivedate").alias("lo"), F.max("arrivedate").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("day"))


def weekday_arrival_profile(clean: DataFrame) -> DataFrame:
    """Arrivals per port city and weekday, and the mean per such weekday."""
    counts = (
        _dated(clean)
        .groupBy(F.col(PORT).alias("port_city"), weekday_sunday0("arrivedate").alias("weekday"))
        .agg(_count())
    )
    days = _days_in_span(clean).groupBy(weekday_sunday0("day").alias("weekday")).agg(F.count(F.lit(1)).alias("_days"))
    return counts.join(days, "weekday").select(
        "port_city", "weekday", "arrivals", (F.col("arrivals") / F.col("_days")).alias("mean_per_day")
    )


def daily_port_counts(clean: DataFrame) -> DataFrame:
    """Arrivals per port city and arrival day (days with arrivals only)."""
    return _dated(clean).groupBy(F.col(PORT).alias("port_city"), F.col("arrivedate").alias("day")).agg(_count())


def rolling_7day_port_arrivals(clean: DataFrame) -> DataFrame:
    """Daily arrivals per port city with the trailing seven-day total."""
    daily = daily_port_counts(clean)
    w = Window.partitionBy("port_city").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("port_city", "day", "arrivals", F.sum("arrivals").over(w).alias("arrivals_7d"))


def year_over_year_port_growth(clean: DataFrame) -> DataFrame:
    """Monthly port arrivals against the same month a year earlier."""
    counts = _monthly_port_counts(clean)
    prior = counts.select(
        "port_city", (F.col("year") + 1).alias("year"), "month", F.col("arrivals").alias("prior_arrivals")
    )
    joined = counts.join(prior, ["port_city", "year", "month"], "left").fillna(0, ["prior_arrivals"])
    growth = F.when(F.col("prior_arrivals") > 0, F.col("arrivals") / F.col("prior_arrivals") - 1)
    return joined.select(
        "port_city", "year", "month", "arrivals", F.col("prior_arrivals").cast("bigint"), growth.alias("growth")
    )


def arrivals_cube_month_visa_gender(clean: DataFrame) -> DataFrame:
    """Counts for every grouping set over month, visa and gender.

    ``level`` names the grouped columns, which tells a subtotal's NULL from
    a NULL in the data.
    """
    keyed = clean.withColumn("month_key", F.date_format("arrivedate", "yyyy-MM"))
    cube = keyed.cube("month_key", "Visa", "gender").agg(
        _count(),
        F.grouping("month_key").alias("_gm"),
        F.grouping("Visa").alias("_gv"),
        F.grouping("gender").alias("_gg"),
    )
    level = F.concat_ws(
        ",",
        F.when(F.col("_gm") == 0, F.lit("month_key")),
        F.when(F.col("_gv") == 0, F.lit("Visa")),
        F.when(F.col("_gg") == 0, F.lit("gender")),
    )
    return cube.select(level.alias("level"), "month_key", "Visa", "gender", "arrivals")


VISA_CATEGORIES = {"business": "Business", "pleasure": "Pleasure", "student": "Student"}


def visa_pivot_by_month(clean: DataFrame) -> DataFrame:
    """One row per arrival month with a count column per visa category."""
    return (
        _dated(clean)
        .groupBy(F.year("arrivedate").alias("year"), F.month("arrivedate").alias("month"))
        .agg(
            *[F.count_if(F.col("Visa") == label).alias(name) for name, label in VISA_CATEGORIES.items()],
            F.count(F.lit(1)).alias("total"),
        )
    )


def daily_port_anomalies(clean: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Port-days with more than ``sigmas`` standard deviations above the mean.

    Days without arrivals count as zeros.  They need not be materialised:
    the mean and the population variance follow from the sum and the sum of
    squares of the daily counts and the number of days in the period.
    """
    daily = daily_port_counts(clean)
    n_days = _dated(clean).select(
        (F.datediff(F.max("arrivedate"), F.min("arrivedate")) + 1).cast("double")
    ).scalar()
    stats = daily.groupBy("port_city").agg(
        (F.sum("arrivals") / n_days).alias("mean_daily"),
        F.sum(F.col("arrivals") * F.col("arrivals")).alias("_s2"),
    )
    stats = stats.withColumn(
        "sd_daily", F.sqrt(F.greatest(F.col("_s2") / n_days - F.col("mean_daily") ** 2, F.lit(0.0)))
    )
    flagged = daily.join(stats, "port_city").where(
        F.col("arrivals") > F.col("mean_daily") + sigmas * F.col("sd_daily")
    )
    return flagged.select("port_city", "day", "arrivals", "mean_daily", "sd_daily")


# -- reports on the star tables ------------------------------------------------

FLAGS = ["arrivalFlag", "departureFlag", "updateFlag", "matchFlag"]


def flag_combinations(fact: DataFrame) -> DataFrame:
    """How often each combination of the four status flags occurs."""
    counts = fact.groupBy(*FLAGS).agg(_count())
    return counts.select(*FLAGS, "arrivals", share_of_total("arrivals", fact).alias("share"))


def arrival_day_temperature(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Arrivals per date dimension row with the date's mean temperature."""
    per_day = fact.groupBy("arrivedate_id").agg(_count())
    joined = dim_date.join(per_day, "arrivedate_id", "left")
    return joined.select(
        "arrivedate_id", "year", "month", "weekday",
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"), "AverageTemperature",
    )


def arrivals_per_capita_by_state(fact: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Arrivals per destination state per thousand residents."""
    per_state = fact.groupBy("AddressTo").agg(_count())
    states = dim_state.where(F.col("TotalPopulation") > 0).select("AddressTo", "State", "TotalPopulation")
    joined = per_state.join(states, "AddressTo")
    return joined.select(
        "AddressTo", "State", "arrivals", "TotalPopulation",
        (F.lit(1000.0) * F.col("arrivals") / F.col("TotalPopulation")).alias("per_1000_residents"),
    )


def port_airport_coverage(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Per airport-dimension row: whether an airport matched, and its arrivals."""
    per_port = fact.groupBy("portOfEntryCity").agg(_count())
    joined = dim_airport.join(per_port, "portOfEntryCity", "left")
    return joined.select(
        "portOfEntryCity", F.col("airport_code").isNotNull().alias("matched"),
        F.coalesce("arrivals", F.lit(0)).cast("bigint").alias("arrivals"),
    )
