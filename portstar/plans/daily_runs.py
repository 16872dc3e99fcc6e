"""Loading dated deliveries of arrivals one by one, and taking a faulty one back.

Deliveries land in folders named by their date.  The run of a date reads its
folder alone, cleans it, and appends the arrivals that the fact lacks and the
travellers that the traveller dimension lacks.  Runs may be repeated, stopped and
restarted, in which case each step that had finished is skipped.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.cleaning import dedupe_by_key
from ..operators.dated import RUN_DATE, DatedTable
from ..operators.keys import run_key
from ..operators.tables import spec
from ..sources import schemas
from ..sources.staging import dated_prefix
from ..storage import Warehouse, list_children
from . import cleaning, star

LANDED = "landed_arrivals"
DAY_FOLDER = "delivery_date={ds}"
#: Deliveries cleaned at the same time while a backlog is loaded.
CLEANED_AT_ONCE = 4


def land_deliveries(warehouse: Warehouse, feed: DataFrame) -> str:
    """Sort a feed that holds many deliveries into one folder for each date; return where they lie."""
    warehouse.write_version(LANDED, feed, partition_by=[RUN_DATE])
    return warehouse.current_version(LANDED)


def delivery_dates(warehouse: Warehouse, landed: str) -> list[dt.date]:
    """Dates of the deliveries under ``landed``, read from the folder names."""
    names = [n.split("=", 1)[1] for n in list_children(warehouse.spark, landed) if n.startswith(f"{RUN_DATE}=")]
    return sorted(dt.date.fromisoformat(name) for name in names)


class DailyRuns:
    """The arrival fact and traveller dimension as the runs so far have left them."""

    def __init__(self, warehouse: Warehouse, landed: str, codes: cleaning.CodeTables):
        self.warehouse = warehouse
        self.landed = landed
        self.codes = codes
        self.cleaned = DatedTable(warehouse, "daily_clean_arrivals", schemas.CLEAN_ARRIVALS)
        self.fact = DatedTable(warehouse, "daily_fact_arrival", spec("fact_arrival").schema)
        self.travellers = DatedTable(warehouse, "daily_dim_tourist", spec("dim_tourist").schema)

    def delivery(self, day: dt.date) -> DataFrame:
        """The raw rows of one delivery; no other folder is listed or read."""
        fields = [f for f in schemas.ARRIVAL_DAILY_FEED.fields if f.name != RUN_DATE]
        return self.warehouse.spark.read.schema(StructType(fields)).parquet(f"{self.landed}/{dated_prefix(DAY_FOLDER, day)}")

    def run(self, day: dt.date) -> None:
        """Load the delivery of ``day``.

        A fact row is skipped when the fact holds its traveller and date,
        NULLs comparing equal, so the earliest delivery sets the values.
        """
        self._clean(day)
        # Travellers first: a run that stops in between leaves no fact row without one.
        self._add_travellers(day)
        self._add_arrivals(day)

    def clean_delivery(self, day: dt.date) -> DataFrame:
        """The clean arrivals of one delivery.

        They are gathered rather than joined with a list of their first rows,
        which Spark would fetch to the driver anew for every day of a backlog.
        """
        return cleaning.clean_small_delivery(self.delivery(day).withColumnRenamed("row_id", "_c0"), self.codes)

    def _clean(self, day: dt.date) -> None:
        self.cleaned.add(day, lambda: self.clean_delivery(day))

    def _add_travellers(self, day: dt.date) -> None:
        self.travellers.add(
            day, lambda: _missing(star.dim_tourist(self.cleaned.read(day)), self.travellers.read(), ["Tourist_id"])
        )

    def _add_arrivals(self, day: dt.date) -> None:
        def new_arrivals() -> DataFrame:
            fact = self.fact.read()
            return _numbered(_missing(star.fact_candidates(self.cleaned.read(day)), fact, star.FACT_KEY), fact)

        self.fact.add(day, new_arrivals)

    def catch_up(self) -> DataFrame:
        """Run every landed delivery in date order; return the fact.

        Deliveries do not depend on each other until they are appended, so
        some are cleaned while earlier ones are loaded.
        """
        days = delivery_dates(self.warehouse, self.landed)
        with ThreadPoolExecutor(CLEANED_AT_ONCE) as cleaners, ThreadPoolExecutor(1) as loader:
            try:
                cleaned = {day: cleaners.submit(self._clean, day) for day in days}
                ready = {day: loader.submit(lambda d=day: (cleaned[d].result(), self._add_travellers(d))) for day in days}
                for day in days:
                    ready[day].result()
                    self._add_arrivals(day)
            finally:
                for waiting in (loader, cleaners):
                    waiting.shutdown(cancel_futures=True)
        return self.fact.read()

    def largest_delivery(self) -> dt.date:
        """The date with the most delivered rows, the earliest of several."""
        sizes = self.warehouse.spark.read.parquet(self.landed).groupBy(RUN_DATE).count()
        return sizes.orderBy(F.desc("count"), RUN_DATE).first()[RUN_DATE]

    def withdraw(self, day: dt.date) -> DataFrame:
        """Leave fact and travellers as if the delivery of ``day`` had never come; return the fact.

        An arrival that the delivery had added comes from the next delivery
        that holds it, if there is one.  All other rows stay as they are.
        """
        self.fact.withdraw(
            day, lambda: _numbered(self._next_rows(day, self.fact, star.fact_columns(), star.FACT_KEY), self.fact.read())
        )
        self.travellers.withdraw(
            day, lambda: self._next_rows(day, self.travellers, star.traveller_columns(), ["Tourist_id"])
        )
        return self.fact.read()

    def _next_rows(self, day: dt.date, table: DatedTable, columns: list[Column], key: list[str]) -> DataFrame:
        """For every key that ``day`` had supplied, the row of the next delivery that holds it."""
        gone = table.read().where(F.col(RUN_DATE) == F.lit(day))
        later = self.cleaned.read().where((F.col(RUN_DATE) > F.lit(day)) & ~F.col(RUN_DATE).isin(table.withdrawn()))
        held = later.select(*columns, RUN_DATE)
        return dedupe_by_key(held.join(_spread(gone, key), _same(held, gone, key), "left_semi"), key, [RUN_DATE])


def _numbered(rows: DataFrame, fact: DataFrame) -> DataFrame:
    """``rows`` with ids above all those of ``fact``."""
    start = F.coalesce(fact.select(F.max("arrive_id") + 1).scalar(), F.lit(0))
    return run_key(rows, "arrive_id", start)


def _same(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    """Equal keys, NULLs comparing equal."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def _missing(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key ``table`` lacks."""
    return rows.join(_spread(table, key), _same(rows, table, key), "left_anti")


def _spread(table: DataFrame, key: list[str]) -> DataFrame:
    """The keys of ``table``, dealt out over the tasks of a join.

    Keys take little room in their files but much in memory, so Spark would take
    those of a long history for small and send them all to every task.
    """
    return table.select(*key).hint("merge")
