"""Quality rules: one projection of ratios against a table of thresholds.

A document is measured once (words, repeated passages, repeated lines, symbols,
stop words), the measures become ratios, and every row of the threshold table
becomes one comparison in the same projection.  No rows are shuffled and no
user functions run, so the cost is one scan whatever the number of rules.

NULL texts count as empty.  Texts without words fail the length rule.  The
stop-word rule holds only for documents in a language whose stop words are
known; it is skipped for all others, and for those without a language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portstar.llm.text import let, text_or_empty, words

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Languages whose frequent function words are listed below, in the same order.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
#: They count together, since texts often quote another of these languages.
STOP_WORDS = (
    "the of and to in a is that it for on with as was be by are at from or an this not "
    "de la le les et des en un une du que est pour dans qui par au sur pas avec "
    "der die das und den von zu mit sich auf für ist im dem nicht ein eine als auch "
    "el los y se del las por con para su al lo como o no es"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= ratio <= high``."""

    name: str
    ratio: str
    low: float
    high: float


#: Symbols and shouted or table-like text are judged per word, lines per line.
#: The stop-word share of running prose is far above its bound in every language.
RULES = (
    Rule("mean_word_length", "mean_word_length", 2.0, 16.0),
    Rule("symbols", "symbol_ratio", 0.0, 0.25),
    Rule("stop_words", "stop_word_ratio", 0.03, 1.0),
    Rule("duplicate_lines", "duplicate_line_ratio", 0.0, 0.5),
)


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or more.

    Each window becomes one number: its hash in the high bits and its position
    in the low ones.  Sorting brings equal windows together, so the work grows
    as n log n even when the whole text repeats.  The hash keeps 64 bits less
    those that the position needs.
    """

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, i: F.least(F.get(positions, i + 1) - p, F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def repeated(packed: Column, low: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(x.bitwiseXOR(other).between(F.lit(0), low), F.lit(False))

        found = F.filter(packed, lambda x, i: same(x, F.get(packed, i + 1)) | same(x, F.get(packed, i - 1)))
        return let(F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low))), covered)

    def measured(hashes: Column, bits: Column) -> Column:
        packed = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - window),
            lambda i: F.call_function(
                "shiftleft", F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]), bits
            ).bitwiseOR(i.cast("bigint")),
        )
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        return let(low, lambda mask: let(F.sort_array(packed), lambda p: repeated(p, mask)))

    bits = F.length(F.bin(F.size(tokens).cast("bigint")))
    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(
        F.size(tokens) > window, let(bits, lambda b: let(hashes, lambda h: measured(h, b)))
    ).otherwise(F.lit(0)).cast("bigint")


def _measures(text: Column, tokens: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(tokens).cast("bigint"),
        "word_chars": (F.length(text) - F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", ""))).cast("bigint"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("bigint"),
        "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))).cast("bigint"),
        "line_counts": let(lines, lambda x: F.struct(
            F.size(x).cast("bigint").alias("lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"),
        )),
        "n_repeat_words": repeated_words(tokens),
    }


def _language(documents: DataFrame, language: str | None) -> Column:
    """The first part of the language code (``en`` of ``en-GB``) in small letters; NULL without such a column."""
    if language not in documents.columns:
        return F.lit(None).cast("string")
    return F.regexp_extract(F.lower(F.col(language).cast("string")), "^[a-z]*", 0)


def _ratios(measured: Column, language: Column) -> dict[str, Column]:
    """The ratios that rules judge; NULL where a ratio says nothing about the document."""
    per_word = F.greatest(measured["n_words"], F.lit(1))
    lines = measured["line_counts"]
    return {
        "mean_word_length": measured["word_chars"] / per_word,
        "symbol_ratio": measured["n_symbols"] / per_word,
        "stop_word_ratio": F.when(language.isin(*STOP_WORD_LANGUAGES), measured["n_stop_words"] / per_word),
        "duplicate_line_ratio": lines["repeated"] / F.greatest(lines["lines"], F.lit(1)),
    }


def compile_rules(rules: tuple[Rule, ...], ratios: dict[str, Column]) -> Column:
    """Array of the names of the rules that a document breaks; no rule is broken by a NULL ratio."""
    broken = [F.when(~ratios[r.ratio].between(r.low, r.high), F.lit(r.name)) for r in rules]
    return F.array_compact(F.array(*broken))


def _measured(text: Column) -> Column:
    """Struct of all measures of a text, which is split into words once."""
    return let(
        text_or_empty(text),
        lambda body: let(
            words(body, WHITE_SPACE),
            lambda tokens: F.struct(*[c.alias(n) for n, c in _measures(body, tokens).items()]),
        ),
    )


def _base_failed(measured: Column) -> Column:
    """Too short, or mostly repeated passages."""
    return (measured["n_words"] < MIN_WORDS) | (
        measured["n_repeat_words"] * 100 > measured["n_words"] * MAX_REPEATED_PERCENT
    )


def apply_rules(
    documents: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    text: str = "text",
    doc_id: str = "doc_id",
    language: str | None = "lang",
) -> DataFrame:
    """Measure every document and judge it.

    Returns ``doc_id`` followed by the counts, ``base_failed`` (too short or
    mostly repeated passages), ``kept`` and the array ``broken_rules``.  One row
    per input row, repeated rows included.
    """
    measured = F.col("measured")
    judged = documents.select(
        F.col(doc_id).alias("doc_id"),
        _measured(F.col(text)).alias("measured"),
        _language(documents, language).alias("language"),
    ).withColumns(
        {
            "base_failed": _base_failed(measured),
            "broken_rules": compile_rules(rules, _ratios(measured, F.col("language"))),
        }
    )
    return judged.select(
        "doc_id",
        "measured.n_words",
        "measured.word_chars",
        "measured.n_symbols",
        measured["line_counts"]["repeated"].alias("n_dup_lines"),
        "measured.n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )


def drop_rejected(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", language: str | None = "lang"
) -> DataFrame:
    """``documents`` without those that the rules reject."""
    # The verdict is one expression: a filter over derived columns would measure each text many times.
    spoken = _language(documents, language)
    kept = let(
        _measured(F.col(text)), lambda m: ~_base_failed(m) & (F.size(compile_rules(rules, _ratios(m, spoken))) == 0)
    )
    return documents.where(kept)
