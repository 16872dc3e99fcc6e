"""Numeric conversions that never fail a job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: Column | str) -> Column:
    """A double or numeric text as an integer, truncated toward zero.

    Going through ``double`` accepts ``'12.7'`` (giving 12) and ``'1e3'``;
    text that is not a number, and values outside the integer range, give
    NULL instead of an error.
    """
    return _col(c).try_cast("double").try_cast("int")


def to_double(c: Column | str) -> Column:
    """Numeric text as a double; anything else NULL."""
    return _col(c).try_cast("double")
