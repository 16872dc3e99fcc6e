"""Reports on the star schema: travellers who arrived in a month.

Both reports join the fact to the traveller and date dimensions, filter on
the date dimension's year and month, and keep travellers who left strictly
after they arrived.  The date dimension filtered to one month is tiny, so
the join to it is a broadcast at run time; the ordered limit runs as a
distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import NIL, key_date

REPORT_COLUMNS = [
    "Tourist_id", "arrivedate_id", "departdate", "arrivalFlag", "departureFlag", "updateFlag", "matchFlag",
]


def _stays_in_month(fact: DataFrame, tourist: DataFrame, dates: DataFrame, year: int, month: int) -> DataFrame:
    in_month = dates.where((F.col("year") == year) & (F.col("month") == month)).select("arrivedate_id")
    travellers = tourist.select("Tourist_id")
    joined = fact.join(travellers, "Tourist_id", "inner").join(in_month, "arrivedate_id", "inner")
    return joined.where(key_date("arrivedate_id") < F.col("departdate"))


def arrivals_in_month(
    fact: DataFrame, tourist: DataFrame, dates: DataFrame, year: int = 2016, month: int = 4, limit: int = 10
) -> DataFrame:
    """The first ``limit`` travellers (by Tourist_id) who arrived in the month
    and left strictly later; same-day and open stays are excluded."""
    rows = _stays_in_month(fact, tourist, dates, year, month)
    return rows.select(*REPORT_COLUMNS).orderBy("Tourist_id").limit(limit)


def updated_arrivals_in_month(
    fact: DataFrame, tourist: DataFrame, dates: DataFrame, year: int = 2016, month: int = 4, limit: int = 10
) -> DataFrame:
    """As :func:`arrivals_in_month`, only travellers with an update flag."""
    rows = _stays_in_month(fact, tourist, dates, year, month).where(F.col("updateFlag") != NIL)
    return rows.select(*REPORT_COLUMNS).orderBy("Tourist_id").limit(limit)
