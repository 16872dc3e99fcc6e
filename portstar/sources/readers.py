"""Readers for the raw feeds.

Each reader binds a fixed schema so that no job pays for schema inference
and a column that arrives under its own name always lands in the right
place.  Parquet feeds are read with the schema directly (the scan prunes
columns and takes pushed filters); CSV feeds skip their header and bind by
position, as CSV has nothing else to bind by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from . import schemas


def read_typed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a feed with a fixed schema.

    For Parquet the schema binds by column name; for CSV it binds by
    position after skipping the header line.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_typed(spark, path, schema)
    raise ValueError(f"unsupported feed format {fmt!r}")


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Skip the header and bind ``schema`` by position.

    ``escape='"'`` makes doubled quotes inside quoted fields read as one
    quote, which is how the feeds quote text.  Spaces around values are
    kept, because codes such as ``'CP '`` must not be trimmed.  Quoted text may
    hold line breaks, so Spark reads each file in one task: deliver large feeds
    as several files.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


def read_csv_delimited(spark: SparkSession, path: str, schema: StructType, sep: str) -> DataFrame:
    """As :func:`read_csv_typed` with another separator (the demography file uses ``;``)."""
    return read_csv_typed(spark, path, schema, sep=sep)


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Take column names from the header and read every column as text."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )


@dataclass(frozen=True)
class FeedPaths:
    """Where the raw feeds of one delivery live."""

    root: str
    fmt: str = "parquet"

    def of(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ".csv"
        return f"{self.root.rstrip('/')}/{name}{suffix}"


#: CSV feeds whose separator is not a comma.
SEPARATORS = {"city_demography": ";"}
#: CSV feeds that name their columns in the header, all of them text.
NAMED_BY_HEADER = {"airport_feed", "airport_feed_later"}


class Feeds:
    """Typed access to the raw feeds and code tables under one folder.

    With ``fmt="csv"`` every feed is read in its own CSV form.  Code tables
    that do not come with the feeds lie under ``codes_root``, as Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", codes_root: str | None = None):
        self.spark = spark
        self.paths = FeedPaths(root, fmt)
        self.codes = Feeds(spark, codes_root) if codes_root else self

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = self.paths.of(name)
        if self.paths.fmt != "csv":
            return read_typed(self.spark, path, schema, self.paths.fmt)
        if name in NAMED_BY_HEADER:
            named = read_csv_untyped(self.spark, path)
            return named.select(*[named[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return read_csv_typed(self.spark, path, schema, SEPARATORS.get(name, ","))

    def arrivals(self) -> DataFrame:
        return self._read("arrival_feed", schemas.ARRIVAL_FEED)

    def arrivals_later(self) -> DataFrame:
        return self._read("arrival_feed_later", schemas.ARRIVAL_FEED)

    def arrivals_daily(self) -> DataFrame:
        return self._read("arrival_daily_feed", schemas.ARRIVAL_DAILY_FEED)

    def arrival_json(self) -> DataFrame:
        return self._read("arrival_json", schemas.ARRIVAL_JSON)

    def airports(self) -> DataFrame:
        return self._read("airport_feed", schemas.AIRPORT_FEED)

    def airports_later(self) -> DataFrame:
        return self._read("airport_feed_later", schemas.AIRPORT_FEED_LATER)

    def demography(self) -> DataFrame:
        return self._read("city_demography", schemas.CITY_DEMOGRAPHY)

    def temperature(self) -> DataFrame:
        return self._read("state_temperature", schemas.STATE_TEMPERATURE)

    def country_codes(self) -> DataFrame:
        return self.codes._read("country_codes", schemas.NUMERIC_CODES)

    def port_codes(self) -> DataFrame:
        return self.codes._read("port_codes", schemas.TEXT_CODES)

    def mode_codes(self) -> DataFrame:
        return self.codes._read("mode_codes", schemas.NUMERIC_CODES)

    def visa_codes(self) -> DataFrame:
        return self.codes._read("visa_codes", schemas.NUMERIC_CODES)
