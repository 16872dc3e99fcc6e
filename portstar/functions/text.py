"""Text column expressions: case, tokens, port labels and keyed values.

All are built from Spark's native functions, so they stay inside whole-stage
code generation and filters on their results can still be planned freely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NIL = "Nil"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_regex(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def normalize_text(c: Column | str, case: str | None = None, trim: bool = False) -> Column:
    """Lower- or upper-case a column and optionally trim surrounding spaces."""
    out = _col(c)
    if trim:
        out = F.trim(out)
    if case == "lower":
        out = F.lower(out)
    elif case == "upper":
        out = F.upper(out)
    elif case is not None:
        raise ValueError(f"case must be 'lower', 'upper' or None, not {case!r}")
    return out


def split_token(c: Column | str, sep: str, index: int) -> Column:
    """Token ``index`` of the column split on the literal ``sep``; NULL if absent.

    ``get`` rather than ``[]`` so that a missing token is NULL instead of an
    error under ANSI mode.
    """
    return F.get(F.split(_col(c), _literal_regex(sep)), index)


def after_first(c: Column | str, sep: str) -> Column:
    """The text after the first ``sep``; NULL when ``sep`` does not occur."""
    col = _col(c)
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substring(col, pos + len(sep), 2147483647))


def first_word(c: Column | str) -> Column:
    """The text before the first space (the whole text when there is none)."""
    return split_token(c, " ", 0)


def split_city_state(label: Column | str) -> tuple[Column, Column]:
    """Split a port label such as ``'ALDER, CA (X)'`` into city and state.

    The city is the text before the first comma, trimmed and lower-cased.
    The state is the text between the first and second comma (or to the
    end), trimmed, upper-cased, then cut to its first word; a label without
    a comma has state ``'Nil'``.
    """
    parts = F.split(_col(label), ",")
    city = F.lower(F.trim(F.get(parts, 0)))
    second = F.get(parts, 1)
    state = F.when(second.isNull(), F.lit(NIL)).otherwise(first_word(F.upper(F.trim(second))))
    return city, state


# A quoted value after the key 'city': -- single or double quotes, no
# nesting, matched without backtracking over the value.
_CITY_VALUE = "'city':\\s*(?:'([^']*)'|\"([^\"]*)\")"


def extract_keyed_value(c: Column | str, default: str = NIL) -> Column:
    """The first ``'city': '...'`` value of dictionary-like text, trimmed.

    The value may be in single or double quotes and keeps its case.  A NULL
    text, or one without such a key, gives ``default``.
    """
    col = _col(c)
    single = F.regexp_extract(col, _CITY_VALUE, 1)
    double = F.regexp_extract(col, _CITY_VALUE, 2)
    found = col.rlike(_CITY_VALUE)
    return F.when(col.isNotNull() & found, F.trim(F.concat(single, double))).otherwise(F.lit(default))


def entry_key_is(name: str):
    """Predicate for ``F.filter`` over map entries: key equals ``name`` ignoring case."""
    lowered = name.lower()

    def predicate(entry: Column) -> Column:
        return F.lower(entry["key"]) == F.lit(lowered)

    return predicate
