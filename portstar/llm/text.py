"""Text expressions that several operators share, all built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Running totals are built by appending; blocks of this length keep that linear.
BLOCK = 256

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_or_empty(column: Column) -> Column:
    """The text, or the empty text for NULL."""
    return F.coalesce(column.cast("string"), F.lit(""))


def words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators`` (a regular expression)."""
    return F.array_remove(F.split(text, separators), "")


def running_totals(numbers: Column) -> Column:
    """Array whose i-th element is the sum of the first i numbers."""
    empty = F.array().cast("array<int>")

    def totals(values: Column) -> Column:
        return F.aggregate(
            values,
            empty,
            lambda done, x: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x),
        )

    def joined(blocks: Column) -> Column:
        offsets = F.array_prepend(totals(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(0))
        return let(
            offsets,
            lambda starts: F.flatten(
                F.transform(blocks, lambda b, i: F.transform(b, lambda x: x + F.get(starts, i)))
            ),
        )

    def blocked(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return let(F.transform(starts, lambda s: totals(F.slice(values, s, BLOCK))), joined)

    return let(numbers, lambda values: F.when(F.size(values) > 0, blocked(values)).otherwise(empty))


def find_spans(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``keep``.

    Positions count code points from 0, the end exclusive.  They follow from
    the lengths of the matches and of the pieces between them, so the text is
    read a fixed number of times whatever the number of matches.
    """

    def located(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(
            F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            found,
            running_totals(steps),
            lambda match, end: F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )
        return F.filter(spans, lambda s: keep(s["value"]))

    def searched(value: Column) -> Column:
        found = F.regexp_extract_all(value, F.lit(pattern), F.lit(0))
        return let(found, lambda f: located(f, F.split(value, pattern, -1)))

    return F.when(text.rlike(pattern), let(text, searched)).otherwise(F.array()).cast(SPAN_TYPE)


def replace_matches(text: Column, pattern: str, keep: Callable[[Column], Column], label: str) -> Column:
    """``text`` with every match of ``pattern`` that passes ``keep`` replaced by ``label``."""

    def rebuilt(value: Column) -> Column:
        found = F.regexp_extract_all(value, F.lit(pattern), F.lit(0))
        replaced = F.transform(found, lambda m: F.when(keep(m), F.lit(label)).otherwise(m))
        pieces = F.zip_with(
            F.split(value, pattern, -1), replaced, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))
        )
        return F.array_join(pieces, "")

    return F.when(text.rlike(pattern), let(text, rebuilt)).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas in the given order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with its columns named by position, so that added columns cannot clash with them."""
    return documents.toDF(*[f"_carried_{i}" for i in range(len(documents.columns))])


def numbered_name(documents: DataFrame, name: str) -> str:
    """What :func:`numbered` calls the column ``name``."""
    return f"_carried_{documents.columns.index(name)}"


def renamed_back(carried: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` again, under their own names."""
    return carried.select(*[F.col(f"_carried_{i}").alias(name) for i, name in enumerate(documents.columns)])
