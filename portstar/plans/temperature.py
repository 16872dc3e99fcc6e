"""Temperature series: climatology, anomalies, gaps, gap filling and clusters.

Series are keyed by state (cleaned data) or by (Country, State) (raw data).
Windows are partitioned by series, and each series holds at most one row
per month, so no window grows with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_month_readings(clean_temperature: DataFrame) -> DataFrame:
    """One reading per (state, dt): the mean over rows with that pair."""
    return clean_temperature.groupBy("state", "dt").agg(F.avg("AverageTemperature").alias("temperature"))


def temperature_monthly_climatology(clean_temperature: DataFrame) -> DataFrame:
    """Mean, minimum and maximum temperature per state and calendar month."""
    readings = state_month_readings(clean_temperature)
    return readings.groupBy("state", F.month("dt").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def temperature_anomalies(clean_temperature: DataFrame) -> DataFrame:
    """Each state-month temperature against the state's mean for that month."""
    readings = state_month_readings(clean_temperature).withColumn("_m", F.month("dt"))
    w = Window.partitionBy("state", "_m")
    mean = F.avg("temperature").over(w)
    return readings.select(
        "state", "dt", "temperature", mean.alias("climate_mean"), (F.col("temperature") - mean).alias("anomaly")
    )


def _valued_months(raw: DataFrame) -> DataFrame:
    """Per (Country, State) series: months with a value and their mean."""
    return (
        raw.where(F.col("AverageTemperature").isNotNull())
        .groupBy("Country", "State", F.trunc("dt", "month").alias("month"))
        .agg(F.avg("AverageTemperature").alias("temperature"))
    )


def temperature_series_gaps(raw: DataFrame) -> DataFrame:
    """First and last valued month of each series and the months missing between."""
    series = raw.select("Country", "State").distinct()
    valued = _valued_months(raw).groupBy("Country", "State").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("present_months"),
    )
    joined = series.join(valued, ["Country", "State"], "left")
    expected = F.coalesce(
        (F.months_between("last_month", "first_month") + 1).cast("int"), F.lit(0)
    )
    present = F.coalesce(F.col("present_months"), F.lit(0)).cast("int")
    return joined.select(
        "Country", "State", "first_month", "last_month",
        expected.alias("expected_months"), present.alias("present_months"),
        (expected - present).alias("missing_months"),
    )


def temperature_gap_fill(raw: DataFrame) -> DataFrame:
    """Complete monthly series with missing months linearly interpolated.

    Each series is expanded to every month between its first and last valued
    month; a missing month takes the straight line between the nearest
    valued months before and after it, by month count.
    """
    valued = _valued_months(raw)
    spans = valued.groupBy("Country", "State").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select(
        "Country", "State", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    grid = months.join(valued, ["Country", "State", "month"], "left")
    idx = F.months_between("month", F.lit("1900-01-01").cast("date")).cast("int")
    grid = grid.withColumn("_i", idx).withColumn("_v", F.when(F.col("temperature").isNotNull(), F.col("_i")))
    by_series = Window.partitionBy("Country", "State").orderBy("_i")
    before = by_series.rowsBetween(Window.unboundedPreceding, 0)
    after = by_series.rowsBetween(0, Window.unboundedFollowing)
    grid = grid.select(
        "*",
        F.last("_v", ignorenulls=True).over(before).alias("_i0"),
        F.last("temperature", ignorenulls=True).over(before).alias("_t0"),
        F.first("_v", ignorenulls=True).over(after).alias("_i1"),
        F.first("temperature", ignorenulls=True).over(after).alias("_t1"),
    )
    interpolated = F.when(
        F.col("_i1") == F.col("_i0"), F.col("_t0")
    ).otherwise(F.col("_t0") + (F.col("_t1") - F.col("_t0")) * (F.col("_i") - F.col("_i0")) / (F.col("_i1") - F.col("_i0")))
    return grid.select(
        "Country", "State", "month",
        F.coalesce("temperature", interpolated).alias("temperature"),
        F.col("temperature").isNull().alias("filled"),
    )


def monthly_profiles(clean_temperature: DataFrame) -> DataFrame:
    """Per state: the 12 monthly mean temperatures, centred on the state's mean."""
    clim = temperature_monthly_climatology(clean_temperature)
    wide = clim.groupBy("state").pivot("month", list(range(1, 13))).agg(F.first("mean_temperature"))
    cols = [str(m) for m in range(1, 13)]
    mean = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols) / F.greatest(
        sum(F.col(c).isNotNull().cast("int") for c in cols), F.lit(1)
    )
    return wide.select(
        "state",
        F.array(*[F.coalesce(F.col(c) - mean, F.lit(0.0)) for c in cols]).alias("profile"),
        mean.alias("mean_temperature"),
    )
