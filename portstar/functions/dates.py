"""Date column expressions: epoch day counts, text keys and calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day counts in the arrival feed start at this date (the SAS convention).
SAS_EPOCH = dt.date(1960, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_days_to_date(c: Column | str, epoch: dt.date = SAS_EPOCH) -> Column:
    """``epoch`` plus the floor of a day count; NULL and zero give NULL.

    Zero is the feed's spelling of a missing date, so 1960-01-01 itself can
    never be expressed.
    """
    days = _col(c)
    offset = F.floor(days).try_cast("int")
    return F.when(days.isNotNull() & (days != 0), F.date_add(F.lit(epoch), offset))


def date_key(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def key_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text back to a date; text that is not a date gives NULL."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")


def weekday_sunday0(c: Column | str) -> Column:
    """Day of the week, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(_col(c)) - 1


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, day of month, weekday (Sunday 0) and ISO-8601 week."""
    d = _col(c)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "weekday": weekday_sunday0(d),
        "week": F.weekofyear(d),
    }


def parse_mmddyyyy(c: Column | str) -> Column:
    """Text of exactly eight digits read as ``MMddyyyy``; anything else NULL.

    Parsing is strict, so ``02302016`` (30 February) is NULL as well.
    """
    text = _col(c)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")
