"""Shared inputs of the arrivals jobs for one delivery folder.

A :class:`Delivery` reads the raw feeds of one folder and builds the cleaned
datasets and star tables lazily, as DataFrames.  Reusing one object within a
job lets Spark plan every use of the cleaned arrivals from the same subplan,
so their shuffles are shared instead of repeated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.readers import Feeds
from . import cleaning, star


class Delivery:
    """Raw feeds, cleaned datasets and star tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", codes_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.feeds = Feeds(spark, data_dir, fmt, codes_dir)

    @cached_property
    def codes(self) -> cleaning.CodeTables:
        return cleaning.CodeTables.from_feeds(self.feeds).checked_for_broadcast()

    @cached_property
    def clean_arrivals(self) -> DataFrame:
        return cleaning.clean_arrivals(self.feeds.arrivals(), self.codes)

    @cached_property
    def clean_arrivals_by_month(self) -> DataFrame:
        """The clean arrivals as a write partitioned by file month wants them."""
        return cleaning.clean_arrivals_by_month(self.feeds.arrivals(), self.codes)

    @cached_property
    def clean_arrivals_later(self) -> DataFrame:
        return cleaning.clean_arrivals(self.feeds.arrivals_later(), self.codes)

    @cached_property
    def clean_airports(self) -> DataFrame:
        return cleaning.clean_airports(self.feeds.airports())

    @cached_property
    def clean_demography(self) -> DataFrame:
        return cleaning.clean_demography(self.feeds.demography())

    @cached_property
    def clean_temperature(self) -> DataFrame:
        return cleaning.clean_temperature(self.feeds.temperature())

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_arrival(self.clean_arrivals)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows without the generated id, for reports that never show it."""
        return star.fact_candidates(self.clean_arrivals)

    @cached_property
    def dim_tourist(self) -> DataFrame:
        return star.dim_tourist(self.clean_arrivals)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean_arrivals, self.clean_temperature)

    @cached_property
    def dim_state(self) -> DataFrame:
        return star.dim_state(self.clean_arrivals, self.clean_demography)

    @cached_property
    def dim_airport(self) -> DataFrame:
        return star.dim_airport(self.clean_arrivals, self.clean_airports)
