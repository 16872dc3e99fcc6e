"""Surrogate keys.

``identity_key`` gives dense keys ``start .. start+n-1`` without sending the
table through one task: rows are spread over hash buckets, numbered within
each bucket, and shifted by the sizes of the lower buckets.  The bucket
sizes form a table of at most ``buckets`` rows, the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def identity_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int | Column = 0,
    buckets: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add a dense 64-bit key ``start, start+1, ...`` over the rows of ``df``.

    ``order_by`` must identify a row (ties between unequal rows would let a
    recomputation number them differently); which row gets which key is
    otherwise unspecified.  ``start`` may be a scalar subquery column, for
    example one past the largest key already in a table.

    ``bucket`` sets the bucket of a row, for example that of the table the rows
    are for.  The rows of a bucket leave here in one task.
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*order_by), F.lit(n_buckets))
    keyed = df.withColumn("_key_bucket", bucket)
    numbered = keyed.withColumn(
        "_key_rn", F.row_number().over(Window.partitionBy("_key_bucket").orderBy(*order_by))
    )
    sizes = keyed.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_key_size"))
    # At most n_buckets rows: a running sum over them is cheap in one task.
    offsets = sizes.select(
        "_key_bucket",
        (F.sum("_key_size").over(Window.orderBy("_key_bucket")) - F.col("_key_size")).alias("_key_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "_key_bucket")
        .withColumn(name, (start_col + F.col("_key_offset") + F.col("_key_rn") - 1).cast("bigint"))
        .drop("_key_bucket", "_key_rn", "_key_offset")
    )


def run_key(df: DataFrame, name: str, start: int | Column = 0) -> DataFrame:
    """Add distinct 64-bit keys from ``start`` on, without a sort or a shuffle.

    The keys leave gaps: each task numbers its rows in a range of its own.  A
    table loaded run by run takes one past its largest key as the next
    ``start``, so later runs have larger keys.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    return df.withColumn(name, (start_col + F.monotonically_increasing_id()).cast("bigint"))


def row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique, non-consecutive 64-bit id (partition-dependent values)."""
    return df.withColumn(name, F.monotonically_increasing_id())
