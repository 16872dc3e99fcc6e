"""Secrets in documents: known formats, and strings that look random.

Known formats follow from patterns.  Other strings are judged by two character
models, one of secrets and one of ordinary words and identifiers.  Each model
holds the probability of every character given the one before it.  A string is
reported when its log-likelihood ratio per character exceeds a threshold.

Both models are counted from labelled samples.  :func:`labelled_strings` makes
them from a corpus: long strings that the known formats leave alone are
ordinary, and the digest of each, written in base 64, is a random string of the
same length; values that the known formats find are secrets too.  Characters outside the alphabet share one symbol, and
every pair starts from a pseudo-count, so an unseen pair is unlikely but never
impossible, and without samples the ratio is 0 everywhere.

Scoring sums looked-up weights in Spark's own functions.  NULL texts count as
empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portstar.llm.text import find_spans, let, replace_matches, text_or_empty

ASSIGNMENT = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]++)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEXADECIMAL = r"[0-9a-f]{24,}+"
#: Strings long enough to judge: letters, digits and the signs of base 64.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
#: Shorter strings still teach the models what ordinary text looks like.
SAMPLE = r"[A-Za-z0-9+/_=-]{12,}+"
#: Documents whose strings train the models, about this many, chosen by hash.
SAMPLED_DOCUMENTS = 5_000
MIN_SECRET = 6

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIZE = len(ALPHABET) + 1
PSEUDO_COUNT = 1.0
#: Mean log-likelihood ratio per character from which on a string counts as random.
THRESHOLD = 0.5


def _value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGNMENT, 2)


#: Kind, pattern, and what a match must fulfil besides.
KNOWN_FORMATS = (
    ("assign", ASSIGNMENT, lambda m: F.length(_value(m)) >= MIN_SECRET),
    ("access", ACCESS_KEY, lambda m: F.lit(True)),
    ("hex", HEXADECIMAL, lambda m: F.lit(True)),
)


def known_secrets(text: Column) -> Column:
    """Spans of the known formats, by start, then assignments before access keys before hexadecimal."""
    found = F.concat(*[find_spans(text, kind, pattern, keep) for kind, pattern, keep in KNOWN_FORMATS])
    return _by_start(found)


def without_known_secrets(text: Column) -> Column:
    """``text`` with every secret of a known format replaced by ``[SECRET]``, the name it is assigned to included."""
    for _, pattern, keep in KNOWN_FORMATS:
        text = let(text, _replacement(pattern, keep))
    return text


def _replacement(pattern: str, keep: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda value: replace_matches(value, pattern, keep, "[SECRET]")


def _by_start(spans: Column) -> Column:
    """``spans`` sorted by start; those that begin together keep their order."""
    keyed = F.transform(spans, lambda s, i: F.struct(s["start"].alias("start"), i.alias("i"), s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda k: k["span"])


def _symbol(string: Column, place: Column) -> Column:
    """Number of the character at ``place`` (from 1) in the alphabet, 0 for all others."""
    return F.instr(F.lit(ALPHABET), F.substring(string, place, F.lit(1)))


def _pairs(string: Column) -> Column:
    """Numbers of the neighbouring character pairs of ``string``."""
    places = F.sequence(F.lit(1), F.length(string) - 1)
    pairs = F.transform(places, lambda i: _symbol(string, i) * SIZE + _symbol(string, i + 1))
    return F.when(F.length(string) > 1, pairs).otherwise(F.array().cast("array<int>"))


def labelled_strings(
    documents: DataFrame, sampled: int = SAMPLED_DOCUMENTS, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``string`` and ``secret``: samples for :func:`train` from about ``sampled`` documents of the corpus."""
    body = text_or_empty(F.col(text))
    one_in = documents.count() // sampled + 1
    chosen = F.pmod(F.xxhash64(F.col(doc_id), body), F.lit(one_in)) == 0
    secrets = F.transform(
        known_secrets(F.col("_text")),
        lambda s: F.when(s["kind"] == "assign", _value(s["value"])).otherwise(s["value"]),
    )
    labelled = let(
        secrets,
        lambda known: F.transform(
            F.regexp_extract_all("_text", F.lit(SAMPLE), F.lit(0)),
            lambda s: F.struct(s.alias("string"), F.array_contains(known, s).alias("secret")),
        ),
    )
    strings = (
        documents.where(chosen).select(body.alias("_text")).select(F.inline(labelled))
    )
    digest = F.base64(F.unhex(F.sha2("string", 512)))
    random = strings.select(F.substring(digest, F.lit(1), F.length("string")).alias("string"), F.lit(True).alias("secret"))
    return strings.union(random)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from ``string`` and ``secret``.

    Only the pair counts reach the driver: at most 68 x 68 for each label.
    """
    counted = (
        samples.select("secret", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("secret", "pair").count()
    )
    counts = {label: [PSEUDO_COUNT] * (SIZE * SIZE) for label in (True, False)}
    for row in counted.collect():
        counts[row["secret"]][row["pair"]] += row["count"]
    weights = []
    for first in range(SIZE):
        rows = {label: counts[label][first * SIZE : (first + 1) * SIZE] for label in counts}
        totals = {label: sum(row) for label, row in rows.items()}
        weights += [
            math.log(a / totals[True]) - math.log(b / totals[False])
            for a, b in zip(rows[True], rows[False], strict=True)
        ]
    return weights


def randomness(string: Column, weights: Column) -> Column:
    """Mean log-likelihood ratio per character pair; positive for random strings."""
    total = F.aggregate(_pairs(string), F.lit(0.0), lambda sum_, pair: sum_ + F.get(weights, pair))
    return total / F.greatest(F.length(string) - 1, F.lit(1))


def find_secrets(
    documents: DataFrame,
    samples: DataFrame | None = None,
    threshold: float = THRESHOLD,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``doc_id``, ``known`` spans and all ``spans`` of secrets, one row per input row.

    ``samples`` (``string``, ``secret``) train the models; by default they come
    from the documents themselves.  Strings that touch a known secret are not
    reported again.
    """
    weights = F.lit(train(labelled_strings(documents, text=text, doc_id=doc_id) if samples is None else samples))
    body = text_or_empty(F.col(text))

    def random_strings(value: Column, known: Column) -> Column:
        found = find_spans(value, "random", CANDIDATE, lambda m: randomness(m, weights) >= threshold)
        return F.filter(
            found, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        )

    return (
        documents.select(F.col(doc_id).alias("doc_id"), body.alias("_text"))
        .withColumn("known", known_secrets(F.col("_text")))
        .select(
            "doc_id",
            "known",
            _by_start(F.concat("known", let(F.col("known"), lambda k: random_strings(F.col("_text"), k)))).alias("spans"),
        )
    )
