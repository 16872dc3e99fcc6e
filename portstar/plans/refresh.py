"""The scheduled refresh from raw feeds to a checked star schema.

Steps run in dependency order: clean the four feeds, stage them, create the
star tables, replace the four dimensions, append new fact rows and check
every table.  Each step reads its inputs back from what the previous steps
wrote, so lineage never reaches past one step.

Restarts are safe by construction:

* datasets and dimensions are replaced through new versions, so a step that
  stops part-way leaves the previous finished version in place;
* the fact append skips keys already present, so repeating it adds nothing;
* a finished step leaves a marker under the run id, so restarting the same
  run skips the steps that already finished.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.tables import LAYOUT_KEY, STAGING_TABLES, STAR_TABLES, add_rows, create_tables, layout_bucket, load_append, load_replace, read_table, spec
from ..sources import schemas
from ..sources.staging import stage
from ..storage import Warehouse, path_exists, touch
from . import cleaning, star
from .context import Delivery

STAR_ORDER = ["fact_arrival", "dim_tourist", "dim_state", "dim_airport", "dim_date"]


def load_fact(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Append the clean arrivals' fact rows whose key the fact lacks; return the fact."""
    fact_spec = spec("fact_arrival")
    create_tables(warehouse, [fact_spec])
    existing = read_table(warehouse, fact_spec)
    # Rows numbered within the table's buckets already lie where its layout wants them.
    bucket = layout_bucket(warehouse, fact_spec)
    load_append(warehouse, star.fact_arrival(clean, existing, bucket), fact_spec, gathered=bucket is not None)
    return read_table(warehouse, fact_spec)


def star_row_counts(warehouse: Warehouse) -> DataFrame:
    """``(table_name, row_count, passed)`` for the five star tables."""
    parts = [quality.check_row_count(read_table(warehouse, spec(n)), n) for n in STAR_ORDER]
    return quality.quality_report(parts)


class StarRefresh:
    """One run of the refresh over one delivery folder into one warehouse.

    ``fmt`` is the form of the feeds, ``"parquet"`` or ``"csv"``; code tables
    that lie elsewhere are found under ``codes_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse: Warehouse,
        run_id: str | None = None,
        fmt: str = "parquet",
        codes_dir: str | None = None,
    ):
        self.spark = spark
        self.delivery = Delivery(spark, data_dir, fmt, codes_dir)
        self.warehouse = warehouse
        self.run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")

    # -- step bookkeeping -----------------------------------------------------
    def _marker(self, step: str) -> str:
        return f"{self.warehouse.root}/_runs/{self.run_id}/{step}"

    def _step(self, name: str, fn: Callable[[], object]) -> None:
        if path_exists(self.spark, self._marker(name)):
            return
        fn()
        touch(self.spark, self._marker(name))

    # -- steps ----------------------------------------------------------------
    def clean_feeds(self) -> None:
        d, wh = self.delivery, self.warehouse
        self._step(
            "clean_arrivals",
            lambda: wh.replace(
                "clean_arrivals", d.clean_arrivals_by_month, partition_by=cleaning.ARRIVAL_PARTITIONS, gathered=True
            ),
        )
        self._step("clean_airports", lambda: wh.replace("clean_airports", d.clean_airports))
        self._step("clean_demography", lambda: wh.replace("clean_demography", d.clean_demography))
        self._step(
            "clean_temperature",
            lambda: wh.replace("clean_temperature", d.clean_temperature, partition_by=["year"]),
        )

    def stage_feeds(self) -> None:
        wh = self.warehouse
        sources = {
            "staging_immigration": ("clean_arrivals", None),
            "staging_airport": ("clean_airports", None),
            "staging_demography": ("clean_demography", None),
            "staging_landtemp": ("clean_temperature", {"id": "stagingtemp_id"}),
        }
        for target in STAGING_TABLES:
            dataset, renames = sources[target.name]
            self._step(
                target.name,
                lambda t=target, ds=dataset, r=renames: stage(wh, wh.current_version(ds), t, "parquet", r),
            )

    def create_star(self) -> None:
        self._step("create_star_tables", lambda: create_tables(self.warehouse, STAR_TABLES))

    def _staged(self, name: str) -> DataFrame:
        return read_table(self.warehouse, spec(name))

    def load_dimensions(self) -> None:
        wh = self.warehouse
        arrivals = self._staged("staging_immigration")
        temps = self._staged("staging_landtemp")
        self._step(
            "dim_state",
            lambda: load_replace(wh, star.dim_state(arrivals, self._staged("staging_demography")), spec("dim_state")),
        )
        self._step("dim_tourist", lambda: load_replace(wh, star.dim_tourist(arrivals), spec("dim_tourist")))
        self._step(
            "dim_airport",
            lambda: load_replace(wh, star.dim_airport(arrivals, self._staged("staging_airport")), spec("dim_airport")),
        )
        self._step("dim_date", lambda: load_replace(wh, star.dim_date(arrivals, temps), spec("dim_date")))

    def load_fact(self) -> None:
        self._step("fact_arrival", lambda: load_fact(self.warehouse, self._staged("staging_immigration")))

    def check(self) -> DataFrame:
        return quality.enforce(star_row_counts(self.warehouse))

    STEPS = ("clean_feeds", "stage_feeds", "create_star", "load_dimensions", "load_fact")

    def run(self, until: str | None = None) -> DataFrame | None:
        """Run every step (or the steps up to and including ``until``).

        Returns the checked row-count report after a full run; raises
        :class:`~portstar.operators.quality.QualityCheckError` when a star
        table is empty.
        """
        for name in self.STEPS:
            getattr(self, name)()
            if name == until:
                return None
        return self.check()


# -- second deliveries ----------------------------------------------------------

def append_redelivery(warehouse: Warehouse, first: DataFrame, later: DataFrame) -> DataFrame:
    """Load the fact from ``first``, then append ``later``'s new arrivals only."""
    load_fact(warehouse, first)
    return load_fact(warehouse, later)


def upsert_fact(fact: DataFrame, later_clean: DataFrame) -> DataFrame:
    """Merge a later delivery into the fact.

    Matched keys (NULL-safe) take the later values and keep their
    ``arrive_id``; unmatched later rows get new ids above every existing
    id; fact rows the delivery does not mention are unchanged.
    """
    updates = star.fact_candidates(later_clean)
    fact_keys = fact.select(
        F.col("Tourist_id").alias("_t"), F.col("arrivedate_id").alias("_d"), F.col("arrive_id").alias("_id")
    )
    on = updates["Tourist_id"].eqNullSafe(F.col("_t")) & updates["arrivedate_id"].eqNullSafe(F.col("_d"))
    updated = updates.join(fact_keys, on, "inner").withColumn("arrive_id", F.col("_id"))
    update_keys = updates.select(F.col("Tourist_id").alias("_t"), F.col("arrivedate_id").alias("_d"))
    if LAYOUT_KEY in fact.columns:
        # Whole fact rows stay where they lie; only the keys of the delivery move.
        update_keys = update_keys.withColumn("_there", F.xxhash64("_t")).hint("merge")
        keep = (
            (fact[LAYOUT_KEY] == F.col("_there"))
            & _equal_values(fact["Tourist_id"], F.col("_t"))
            & _equal_values(fact["arrivedate_id"], F.col("_d"))
        )
    else:
        keep = fact["Tourist_id"].eqNullSafe(F.col("_t")) & fact["arrivedate_id"].eqNullSafe(F.col("_d"))
    untouched = fact.join(update_keys, keep, "left_anti")
    inserted = star.new_fact_rows(updates, fact)
    cols = star.FACT_COLUMNS
    return untouched.select(*cols).unionByName(updated.select(*cols)).unionByName(inserted.select(*cols))


def _equal_values(a: Column, b: Column) -> Column:
    """NULL-safe equality in a form that Spark does not add to the keys of a join."""
    return F.coalesce(~(a < b) & ~(a > b), a.isNull() & b.isNull())


def append_new_members(warehouse: Warehouse, name: str, members: DataFrame, key: list[str]) -> tuple[int, int, int]:
    """Append members whose key the dimension lacks; never change existing rows.

    Returns ``(rows_before, rows_added, rows_after)``.  The dimension keeps
    growing through appends, so fact keys loaded earlier are never orphaned.
    """
    target = spec(name)
    current = warehouse.read(name, schema=target.schema)
    before = current.count()
    cond = None
    for k in key:
        c = members[k].eqNullSafe(current[k])
        cond = c if cond is None else cond & c
    fresh = members.join(current.select(*key), cond, "left_anti").dropDuplicates(key)
    staged = warehouse.replace(f"{name}__additions", fresh.select(*target.columns))
    added = staged.count()
    add_rows(warehouse, staged, target)
    return before, added, before + added


def reload_arrival_month(
    warehouse: Warehouse, raw: DataFrame, codes: cleaning.CodeTables, year: int, month: int
) -> DataFrame:
    """Re-clean one file month and replace only that partition of the dataset."""
    rows = raw.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
    cleaned = cleaning.clean_arrivals(rows, codes)
    in_month = (F.col("i94year") == year) & (F.col("i94month") == month)
    if cleaned.isEmpty() and warehouse.exists("clean_arrivals"):
        # No rows overwrite nothing: write a version without the month.
        others = warehouse.read("clean_arrivals", schema=schemas.CLEAN_ARRIVALS).where(~in_month)
        warehouse.replace("clean_arrivals", others, cleaning.ARRIVAL_PARTITIONS, schemas.CLEAN_ARRIVALS)
    else:
        warehouse.replace_partitions("clean_arrivals", cleaned, cleaning.ARRIVAL_PARTITIONS)
    current = warehouse.read("clean_arrivals", schema=schemas.CLEAN_ARRIVALS)
    return current.where(in_month).select(
        *schemas.CLEAN_ARRIVALS.fieldNames()
    )
