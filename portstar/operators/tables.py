"""Table specifications and loads.

A :class:`TableSpec` fixes a table's columns, keys, declared text widths and
layout.  Loads always bind columns by name: a source whose columns come in
another order, lack a target column or carry an extra one loads the same
way every time.  New rows are validated (bound to the spec) before anything
is written, so a rejected load leaves its target as it was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.schemas import schema_from_text
from ..storage import Warehouse, list_children, make_dirs, path_exists, touch


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    appendable: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _spec(name, text, **kw) -> TableSpec:
    return TableSpec(name, schema_from_text(text), **kw)


STAGING_TABLES = [
    _spec(
        "staging_immigration",
        "cicid double, i94citizenship string, i94resident string, Visa string, i94modeOfEntry string, "
        "i94AddressTo string, i94PortOfEntryCity string, i94PortOfEntryState string, gender string, "
        "arrivedate date, departdate date, i94birthyear int, i94age int, fltno string, airline string, "
        "visatype string, visapost string, dtadfile string, occup string, entdepa string, entdepd string, "
        "entdepu string, matflag string, dtaddto string, insnum string, admnum double",
    ),
    _spec(
        "staging_airport",
        "ident string, type string, name string, iso_country string, municipality string, gps_code string, "
        "iata_code string, local_code string, statecode string, latitude_deg string, longitude_deg string, "
        "coordinate string, geocode string, iso_region_state string, ElevationFt int, City string",
    ),
    _spec(
        "staging_demography",
        "StateCode string, State string, MedianAge double, TotalPopulation bigint, NumberOfVeterans bigint, "
        "AverageHouseholdSize double, ForeignBorn bigint, FemalePopulation bigint, MalePopulation bigint",
    ),
    _spec(
        "staging_landtemp",
        "stagingtemp_id bigint, dt date, AverageTemperature double, AverageTemperatureUncertainty double, "
        "Country string, state string",
    ),
]

STAR_TABLES = [
    _spec(
        "fact_arrival",
        "arrive_id bigint, Tourist_id double, arrivedate_id string, AddressTo string, portOfEntryCity string, "
        "departdate date, arrivalFlag string, departureFlag string, updateFlag string, matchFlag string, "
        "admittedDate string",
        primary_key=("arrive_id", "Tourist_id", "arrivedate_id"),
        widths={
            "AddressTo": 5, "portOfEntryCity": 30, "arrivalFlag": 5, "departureFlag": 5, "updateFlag": 5,
            "matchFlag": 5, "admittedDate": 10, "arrivedate_id": 20,
        },
        cluster_by=("Tourist_id",),
        sort_by=("arrivedate_id",),
        appendable=True,
    ),
    _spec(
        "dim_tourist",
        "Tourist_id double, gender string, birthyear int, citizenship string, resident string, age int, "
        "occupation string, Visa string, visatype string, visapost string, flight_no string, airline string, "
        "issuanceNum string, admissionNum double",
        primary_key=("Tourist_id",),
        widths={
            "gender": 5, "Visa": 20, "visatype": 10, "visapost": 10, "airline": 10, "issuanceNum": 10,
            "flight_no": 20,
        },
        cluster_by=("Tourist_id",),
    ),
    _spec(
        "dim_state",
        "AddressTo string, StateCode string, State string, MedianAge double, MalePopulation bigint, "
        "FemalePopulation bigint, TotalPopulation bigint, NumberOfVeterans bigint, ForeignBorn bigint, "
        "AverageHouseholdSize double",
        primary_key=("AddressTo",),
        widths={"AddressTo": 5, "StateCode": 5, "State": 20},
    ),
    _spec(
        "dim_airport",
        "airport_id bigint, airport_code string, portOfEntryCity string, gps_code string, iata_code string, "
        "local_code string, name string, type string, iso_country string, municipality string, "
        "statecode string, ElevationFt int",
        primary_key=("airport_id",),
        not_null=("portOfEntryCity",),
        unique=("portOfEntryCity",),
        widths={
            "airport_code": 10, "portOfEntryCity": 30, "gps_code": 5, "iata_code": 5, "local_code": 5,
            "iso_country": 5, "statecode": 5,
        },
    ),
    _spec(
        "dim_date",
        "arrivedate_id string, year int, month int, day int, weekday int, week int, "
        "AverageTemperature double, AverageTemperatureUncertainty double",
        primary_key=("arrivedate_id",),
        widths={"arrivedate_id": 20},
    ),
]

SPECS = {s.name: s for s in [*STAGING_TABLES, *STAR_TABLES]}


def spec(name: str) -> TableSpec:
    return SPECS[name]


def insert_columns(df: DataFrame, target: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows shaped to ``target``: listed (or all shared) columns cast by name,
    every other target column a typed NULL."""
    available = set(df.columns)
    wanted = set(columns) if columns is not None else available
    out = []
    for f in target.schema.fields:
        if f.name in wanted and f.name in available:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def append_ignore_extra(df: DataFrame, target: TableSpec) -> DataFrame:
    """Rows for an append that discards columns only the source has.

    Every target column must be present in the source.
    """
    missing = [c for c in target.columns if c not in df.columns]
    if missing:
        raise ValueError(f"source lacks columns of {target.name}: {missing}")
    return insert_columns(df, target)


def append_fill_target(df: DataFrame, target: TableSpec) -> DataFrame:
    """Rows for an append that fills columns only the target has with NULL."""
    return insert_columns(df, target)


def create_tables(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Create each missing table with no rows; leave existing tables alone.

    A table with ``cluster_by`` is created with that layout, which every later
    load keeps.  Returns ``(table_name, created)``.
    """
    rows = []
    for s in specs:
        if s.cluster_by:
            created = not warehouse.exists(s.name)
            if created:
                _write_laid_out(warehouse, warehouse.spark.createDataFrame([], s.schema), s, warehouse.new_version(s.name))
        else:
            created = warehouse.create_empty(s.name, s.schema)
        rows.append((s.name, created))
    return warehouse.spark.createDataFrame(rows, "table_name string, created boolean")


def load_replace(warehouse: Warehouse, df: DataFrame, target: TableSpec) -> DataFrame:
    """Replace a table's contents with ``df`` (bound by name) and read it back.

    The new rows go to a new version; the old contents stay readable until
    the write has finished.  A table with ``cluster_by`` gets that layout.
    """
    rows = insert_columns(df, target)
    if not target.cluster_by:
        return warehouse.replace(target.name, rows, schema=target.schema)
    _write_laid_out(warehouse, rows, target, warehouse.new_version(target.name))
    return read_table(warehouse, target)


def load_append(warehouse: Warehouse, df: DataFrame, target: TableSpec, gathered: bool = False) -> None:
    """Append ``df`` (bound by name, missing columns NULL) to an appendable table."""
    if not target.appendable:
        raise ValueError(f"{target.name} is replaced, not appended")
    add_rows(warehouse, df, target, gathered)


def add_rows(warehouse: Warehouse, df: DataFrame, target: TableSpec, gathered: bool = False) -> None:
    """Add rows as new files that follow the table's layout; existing files stay.

    ``gathered`` rows already lie together by :func:`layout_bucket` and are written where they are.
    """
    rows = append_fill_target(df, target)
    location = warehouse.location(target.name)
    if location is None and target.cluster_by:
        location = warehouse.new_version(target.name)
    if target.cluster_by and (not path_exists(warehouse.spark, location) or _buckets(warehouse, location)):
        _write_laid_out(warehouse, rows, target, location, gathered)
    else:
        warehouse.append(target.name, rows)


def read_table(warehouse: Warehouse, target: TableSpec) -> DataFrame:
    """The table's current rows, in the spec's column order."""
    return read_laid_out(warehouse, target).select(*target.columns)


def read_laid_out(warehouse: Warehouse, target: TableSpec) -> DataFrame:
    """As :func:`read_table`, with :data:`LAYOUT_KEY`: tables laid out alike join on it without a shuffle."""
    location = warehouse.location(target.name)
    buckets = _buckets(warehouse, location) if location and target.cluster_by else None
    if buckets is None:
        return warehouse.read(target.name, schema=target.schema)
    return warehouse.spark.table(_declare(warehouse, target, location, buckets))


#: Spark rewrites floating-point join keys, after which they no longer match the
#: buckets.  So the buckets follow this hash of the declared columns.
LAYOUT_KEY = "_layout_key"
#: Marker file that records how many buckets a table has.
BUCKETS = "_buckets-"


def _buckets(warehouse: Warehouse, location: str) -> int | None:
    """The number of buckets of the table at ``location``, None for one without a layout."""
    marks = [name for name in list_children(warehouse.spark, location) if name.startswith(BUCKETS)]
    return int(marks[0].removeprefix(BUCKETS)) if marks else None


def layout_bucket(warehouse: Warehouse, target: TableSpec) -> Column | None:
    """The bucket of a row in the table's files, None for a table without a layout."""
    buckets = _buckets(warehouse, warehouse.location(target.name)) if target.cluster_by else None
    return None if buckets is None else F.pmod(F.hash(F.xxhash64(*target.cluster_by)), F.lit(buckets))


def _declare(warehouse: Warehouse, target: TableSpec, location: str, buckets: int) -> str:
    """Tell the session's catalog how the files at ``location`` are laid out; return the table's name."""
    table = f"{target.name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    if warehouse.spark.catalog.tableExists(table):
        warehouse.spark.catalog.refreshTable(table)
        return table
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in target.schema.fields)
    columns += f", {LAYOUT_KEY} bigint"
    ordered = f" SORTED BY ({', '.join(target.sort_by)})" if target.sort_by else ""
    warehouse.spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({LAYOUT_KEY}){ordered}"
        f" INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def _write_laid_out(
    warehouse: Warehouse, rows: DataFrame, target: TableSpec, location: str, gathered: bool = False
) -> None:
    """Add rows in the target's layout, one file for each bucket that gets rows.

    A new table takes as many buckets as the session has shuffle partitions.
    """
    spark = warehouse.spark
    buckets = _buckets(warehouse, location)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        make_dirs(spark, location)
        touch(spark, f"{location}/{BUCKETS}{buckets}")
    table = _declare(warehouse, target, location, buckets)
    key = F.xxhash64(*target.cluster_by)
    dealt = rows if gathered else rows.repartition(buckets, key)
    dealt.select(*target.columns, key.alias(LAYOUT_KEY)).write.insertInto(table)


def write_clustered(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    bucket_by: Sequence[str],
    buckets: int,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Save ``df`` as a bucketed (and optionally sorted) table and read it back.

    Two tables bucketed on the same key with the same bucket count join
    without a shuffle of either side.
    """
    # One task for each bucket, instead of every task writing every bucket.
    writer = df.repartition(buckets, *bucket_by).write.mode("overwrite").option("path", path).bucketBy(buckets, *bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
    return spark.table(table)


def register_views(warehouse: Warehouse, specs: Sequence[TableSpec]) -> list[str]:
    """Expose each table's current contents as a temporary view of its name.

    Analysts can then query the star with ``spark.sql``; a view reads the
    version that was current when it was registered.  Returns the names.
    """
    names = []
    for s in specs:
        if warehouse.exists(s.name):
            read_table(warehouse, s).createOrReplaceTempView(s.name)
            names.append(s.name)
    return names
