"""Row cleaning: sentinels, gaps, imputation, deduplication and decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, NumericType, ShortType

from .relational import BROADCAST_ROW_LIMIT, broadcast_if_small


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL with a per-column sentinel (``'Nil'``, ``0``, ...)."""
    return df.na.fill(values)


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN) in ``subset``, or in any column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def impute_mean(df: DataFrame, cols: Sequence[str], complete_over: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs in ``cols`` with means taken over complete rows only.

    A row is complete when none of ``complete_over`` (default: every column)
    is NULL.  Integer columns take the mean truncated toward zero.  With no
    complete row the means are NULL and the gaps stay.

    The means are scalar subqueries: one partial aggregation over the data,
    whose single value every task reads, so the plan stays lazy and needs no
    join.
    """
    check = list(complete_over) if complete_over else df.columns
    complete = F.lit(True)
    for c in check:
        complete = complete & F.col(c).isNotNull()
    means = df.where(complete).select(*[F.avg(c).alias(c) for c in cols])
    types = {f.name: f.dataType for f in df.schema.fields}
    filled = {}
    for c in cols:
        mean = means.select(c).scalar()
        if isinstance(types[c], (IntegerType, LongType, ShortType)):
            mean = mean.cast(types[c])  # truncates toward zero
        filled[c] = F.coalesce(F.col(c), mean)
    return df.withColumns(filled)


def dedupe_by_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, for each key, the first whole row by ``order_by``.

    Spark plans the ``row_number() == 1`` filter with a partial group limit
    before the shuffle, so a key repeated on many rows is cut to one row per
    task before it moves; a hot key cannot swamp one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_by_unique_order(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order_col``.

    ``order_col`` must be unique and non-NULL (a row index).  The smallest
    value per key is found by a hash aggregate with map-side partial
    aggregation, which reads only the key and order columns; the whole rows
    are then kept by a semi-join on the unique order value.  A key repeated
    on a third of all rows costs one partial row per task, and the join key
    is unique, so neither step can skew.  Wide rows are never sorted.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)
    return df.join(firsts, order_col, "left_semi")


#: Into how many tasks the rows of one value of the gathering columns go.
GATHERED_SLICES = 16


def gather_first_by_unique_order(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], order_col: str, by: Sequence[str]
) -> DataFrame:
    """As :func:`first_by_unique_order`, with the rows gathered by the columns ``by``.

    Whole rows move once, to where a write partitioned by ``by`` wants them,
    instead of once for the choice and again for the write.  The smallest
    ``order_col`` of each key travels there as a mark beside the row it stands
    for, so no task and no driver ever holds a list of the keys.  The rows of one
    value of ``by`` are dealt over :data:`GATHERED_SLICES` tasks.

    ``candidates`` are the same rows with no more than ``keys``, ``order_col`` and
    ``by``, which often cost less than the whole rows.
    """
    firsts = candidates.where(F.col(order_col).isNotNull()).groupBy(*keys).agg(
        *[F.min_by(c, order_col).alias(c) for c in by], F.min(order_col).alias(order_col)
    )
    marks = firsts.select(*by, order_col, F.lit(True).alias("_mark"))
    rows = df.where(F.col(order_col).isNotNull()).withColumn("_mark", F.lit(False))
    marked = rows.unionByName(marks, allowMissingColumns=True)
    dealt = marked.withColumn("_slice", F.pmod(F.xxhash64(order_col), F.lit(GATHERED_SLICES))).repartition(*by, "_slice")
    same_row = Window.partitionBy(*by, "_slice", order_col)
    chosen = dealt.withColumn("_first", F.max("_mark").over(same_row)).where(F.col("_first") & ~F.col("_mark"))
    return chosen.select(*df.columns)


def strip_agg_names(df: DataFrame) -> DataFrame:
    """Rename ``sum(X)`` and ``avg(X)`` to ``X``; other names stay.

    Raises when two columns would end up with the same name.
    """
    import re

    names = [re.sub(r"^(?:sum|avg)\((.*)\)$", r"\1", c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"stripping aggregate names collides: {names}")
    return df.toDF(*names)


def decode_codes(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    out: str,
    on_missing: str = "error",
    default: str | None = None,
    broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Replace a code column's values by labels from a ``(code, label)`` table.

    Numeric codes match by value (``101.0`` finds key ``101``); text codes
    match exactly, untrimmed.  ``on_missing``:

    * ``"error"`` -- fail the job, naming the column and the code;
    * ``"null"``  -- leave the label NULL;
    * ``"default"`` -- use ``default``.

    The table is joined with a broadcast when its size is proven small, so
    decoding adds no shuffle.  ``broadcast_rows=None`` leaves the decision to
    the caller (for a table already checked and marked).
    """
    side = lookup.select(F.col("code").alias("_code"), F.col("label").alias("_label"))
    if broadcast_rows is not None:
        side = broadcast_if_small(side, broadcast_rows)
    joined = df.join(side, _same_code(df, col, side), "left")
    label = F.col("_label")
    if on_missing == "error":
        label = F.when(F.col("_code").isNull(), _unknown_code(col)).otherwise(label)
    elif on_missing == "default":
        label = F.coalesce(label, F.lit(default))
    elif on_missing != "null":
        raise ValueError(f"on_missing must be 'error', 'null' or 'default', not {on_missing!r}")
    return joined.withColumn(out, label).drop("_code", "_label")


def require_known_codes(
    df: DataFrame, col: str, lookup: DataFrame, broadcast_rows: int | None = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """The same rows; the job fails, naming column and code, when ``lookup`` lacks a code.

    ``broadcast_rows`` is as for :func:`decode_codes`.
    """
    codes = lookup.select(F.col("code").alias("_code")).distinct()
    side = F.broadcast(codes) if broadcast_rows is None else broadcast_if_small(codes, broadcast_rows)
    joined = df.join(side, _same_code(df, col, side), "left")
    return joined.withColumn(col, F.when(F.col("_code").isNull(), _unknown_code(col)).otherwise(F.col(col))).drop("_code")


def _same_code(df: DataFrame, col: str, side: DataFrame) -> Column:
    """Equal codes, found by a whole number.

    Spark keeps a list with any other key in whole memory pages, tens of megabytes
    for a few codes, and builds one for each job that decodes.  The codes themselves
    are compared in a form that Spark does not add to the keys.
    """
    value, code = df[col], side["_code"]
    kinds = [df.schema[col].dataType, side.schema["_code"].dataType]
    if all(isinstance(kind, NumericType) for kind in kinds):
        value, code = value.cast("double"), code.cast("double")
    elif kinds[0] != kinds[1]:
        return value == code
    return (F.xxhash64(value) == F.xxhash64(code)) & ~(value < code) & ~(value > code)


def _unknown_code(col: str) -> Column:
    """Fail the job with the column and its code."""
    return F.raise_error(
        F.concat(F.lit(f"unknown code in {col}: "), F.coalesce(F.col(col).cast("string"), F.lit("NULL")))
    )
