"""Joins, aggregates and limits.

Broadcasting is decided by a row-count check on the small side, never by
assumption: a side is broadcast only when it provably holds at most
``max_rows`` rows, and otherwise joins through a shuffle (where adaptive
execution may still pick a broadcast from runtime sizes).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables at or under this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check is cheap however large
    the table is.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small enough."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def enrich_left(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left outer join that adds the lookup's columns.

    Unmatched rows get NULLs; a key repeated in the lookup repeats the row.
    With ``broadcast_rows`` the lookup is broadcast when it is within that
    many rows.
    """
    side = broadcast_if_small(lookup, broadcast_rows) if broadcast_rows else lookup
    return df.join(side, on, "left")


def star_join(fact: DataFrame, dims: Iterable[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner-join the fact to each ``(dimension, key)`` in turn."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def global_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the mean of each column, named after the column."""
    return df.agg(*[F.avg(c).alias(c) for c in cols])


def group_aggregate(
    df: DataFrame, keys: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    """Group on ``keys`` with ``'sum'`` or ``'avg'`` per measure column."""
    funcs = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
    return df.groupBy(*keys).agg(*[funcs[how](c).alias(c) for c, how in measures.items()])


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row ``SELECT DISTINCT`` (NULLs compare equal)."""
    return (df.select(*cols) if cols else df).distinct()


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows, the first by ``order_by`` when given.

    An ordered limit plans as a distributed top-k (each task keeps its best
    ``n``), so nothing but ``n`` rows per task reaches the final step.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where NULL equals NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def share_within(count_col: str, *partition: str) -> Column:
    """``count_col`` divided by its total within each ``partition`` group.

    Meant for already aggregated rows: the window shuffles them by the
    partition keys only.
    """
    from pyspark.sql import Window

    if not partition:
        raise ValueError("share_within needs partition columns; use share_of_total")
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))


def share_of_total(count_col: str, rows: DataFrame) -> Column:
    """``count_col`` divided by the row count of ``rows``.

    The total is a scalar subquery: Spark computes it once with partial
    aggregation and hands the single value to every task.
    """
    total = rows.select(F.count(F.lit(1))).scalar()
    return F.col(count_col) / total
