"""Column profiles that grow with each delivery.

What a delivery adds is stored once, as counts and a sketch of each column's
values.  A profile up to some date merges those small rows, so a new delivery is
profiled without reading earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ..operators.dated import RUN_DATE
from ..sources.schemas import schema_from_text
from ..storage import Warehouse

ADDED = "delivery_additions"
ADDED_SCHEMA = schema_from_text(f"{RUN_DATE} date, column_name string, row_count bigint, null_count bigint").add(
    "sketch", "binary"
)
#: Sketches of 4,096 cells: a standard error of about two percent.
SKETCH_CELLS = 12


def _value(field: StructField) -> Column:
    """The column's value as text; sketches skip empty text, so every value gets a first letter."""
    value = F.col(field.name)
    if isinstance(field.dataType, DoubleType):
        value = value + 0.0  # Turns -0.0 into 0.0.
    return F.concat(F.lit("v"), value.cast("string"))


def additions(feed: DataFrame) -> DataFrame:
    """Rows, NULLs and a sketch of the values, for every delivery and column of ``feed``."""
    fields = [f for f in feed.schema.fields if f.name not in ("row_id", RUN_DATE)]
    measures = [F.count("*").alias("rows")]
    for i, field in enumerate(fields):
        measures.append(F.count_if(F.col(field.name).isNull()).alias(f"nulls_{i}"))
        measures.append(F.hll_sketch_agg(_value(field), SKETCH_CELLS).alias(f"sketch_{i}"))
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col("rows").alias("row_count"),
            F.col(f"nulls_{i}").alias("null_count"),
            F.col(f"sketch_{i}").alias("sketch"),
        )
        for i, field in enumerate(fields)
    ]
    return feed.groupBy(RUN_DATE).agg(*measures).select(RUN_DATE, F.inline(F.array(*columns)))


def update_profiles(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Store what the deliveries not profiled yet add; return the profile as of every delivery.

    ``feed`` should be partitioned by delivery date, so that only new
    deliveries are read.
    """
    warehouse.create_empty(ADDED, ADDED_SCHEMA)
    known = [r[0] for r in warehouse.read(ADDED, ADDED_SCHEMA).select(RUN_DATE).distinct().collect()]
    warehouse.append(ADDED, additions(feed.where(~F.col(RUN_DATE).isin(known))))
    so_far = Window.partitionBy("column_name").orderBy(RUN_DATE)
    return warehouse.read(ADDED, ADDED_SCHEMA).select(
        RUN_DATE,
        "column_name",
        F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("null_count").over(so_far).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("approx_distinct"),
    )


DRIFT_COLUMNS = ["i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype"]


def delivery_drift(feed: DataFrame) -> DataFrame:
    """How far the values of each delivery depart from those of all earlier ones, column by column.

    ``drift`` is half the sum of the differences between each value's share of
    the delivery and its share of all earlier rows; NULL counts as a value.
    Everything after the first count works on one row for each value and day.
    """
    kinds = {f.name: f for f in feed.schema.fields}
    values = [F.struct(F.lit(c).alias("column_name"), _value(kinds[c]).alias("value")) for c in DRIFT_COLUMNS]
    counts = feed.select(RUN_DATE, F.inline(F.array(*values))).groupBy(RUN_DATE, "column_name", "value").agg(F.count("*").alias("n"))
    before = Window.orderBy(RUN_DATE).rowsBetween(Window.unboundedPreceding, -1)
    # Every column has one value in every row, so the rows of a delivery are counted once.
    sizes = feed.groupBy(RUN_DATE).agg(F.count("*").alias("delivered_rows")).withColumn("earlier_rows", F.sum("delivered_rows").over(before))
    seen = Window.partitionBy("column_name", "value").orderBy(RUN_DATE).rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumn("earlier", F.coalesce(F.sum("n").over(seen), F.lit(0)))
    shares = known.join(sizes.where(F.col("earlier_rows").isNotNull()), RUN_DATE)
    here, there = F.col("n") / F.col("delivered_rows"), F.col("earlier") / F.col("earlier_rows")
    return shares.groupBy(RUN_DATE, "column_name", "delivered_rows", "earlier_rows").agg(
        F.sum(F.when(F.col("earlier") == 0, F.col("n")).otherwise(0)).alias("unseen_rows"),
        # Values that the delivery lacks add their whole earlier share.
        ((F.sum(F.abs(here - there)) + F.greatest(1 - F.sum(there), F.lit(0.0))) / 2).alias("drift"),
    )
