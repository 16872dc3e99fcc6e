"""Column expressions used by the cleaning and star-building jobs."""

from .dates import (
    SAS_EPOCH,
    calendar_parts,
    date_key,
    epoch_days_to_date,
    key_date,
    month_start,
    parse_mmddyyyy,
    weekday_sunday0,
)
from .numbers import to_double, to_int
from .text import (
    NIL,
    after_first,
    entry_key_is,
    extract_keyed_value,
    first_word,
    normalize_text,
    split_city_state,
    split_token,
)

__all__ = [
    "NIL",
    "SAS_EPOCH",
    "after_first",
    "calendar_parts",
    "date_key",
    "entry_key_is",
    "epoch_days_to_date",
    "extract_keyed_value",
    "first_word",
    "key_date",
    "month_start",
    "normalize_text",
    "parse_mmddyyyy",
    "split_city_state",
    "split_token",
    "to_double",
    "to_int",
    "weekday_sunday0",
]
