"""A quality score from an additive model with pairwise interactions.

The score of a document is a sum of table look-ups: one table per measure of
its text, and one per chosen pair of measures.  The tables are learned by cyclic
boosting.  Each round visits the measures in turn and adds a small tree over the
bins of that measure alone, fitted to what the sum so far gets wrong; the pairs
that explain most of the rest are then boosted in the same way.  Every table can
be read and plotted, since nothing else enters the score.

Measures are computed by Spark for all documents.  Training takes a sample
of labelled rows of about a given size, chosen by hash, to the driver: a few numbers for each
row, never its text.  NULL texts count as empty and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portstar.llm.quality_rules import STOP_WORDS, WHITE_SPACE
from portstar.llm.text import let, text_or_empty, words

#: Labelled rows that train the model, about this many.
SAMPLED_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 5
ROUNDS = 200
RATE = 0.1
#: Added to the curvature of every leaf, so that small leaves learn little.
SHRINK = 1.0


def measures(text: Column, tokens: Column) -> dict[str, Column]:
    """What the model knows about a text."""
    n = F.greatest(F.size(tokens), F.lit(1))
    length = F.greatest(F.length(text), F.lit(1))

    def share_left(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    return {
        "log_words": F.log1p(F.size(tokens).cast("double")),
        "word_length": F.length(text) / n,
        "symbols": share_left(r"[^#*$%&|<>]++") / n,
        "exclamations": share_left(r"[^!?]++") / n,
        "capitals": share_left(r"[^\p{Lu}]++") / length,
        "digits": share_left(r"[^0-9]++") / length,
        "different_words": F.size(F.array_distinct(tokens)) / F.sqrt(n.cast("double")),
        "stop_words": F.size(F.filter(tokens, lambda w: w.isin(STOP_WORDS))) / n,
        "repeated_lines": let(lines, lambda x: 1 - F.size(F.array_distinct(x)) / F.greatest(F.size(x), F.lit(1))),
    }


def with_measures(documents: DataFrame, text: str, *keep: str) -> DataFrame:
    """The ``keep`` columns and the array ``measures`` of every row."""
    split_up = documents.select(*keep, text_or_empty(F.col(text)).alias("_text")).withColumn(
        "_words", words(F.col("_text"), WHITE_SPACE)
    )
    values = measures(F.col("_text"), F.col("_words"))
    return split_up.select(*keep, F.array(*[c.cast("double") for c in values.values()]).alias("measures"))


def _leaves(gradient: np.ndarray, curvature: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Value of each bin under the best small tree over ordered bins, and the tree's gain."""
    total_g, total_h = gradient.sum(), curvature.sum()
    own = total_g**2 / (total_h + SHRINK)
    value = np.full(len(gradient), total_g / (total_h + SHRINK))
    if depth == 0 or len(gradient) < 2:
        return value, own
    left_g, left_h = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
    gains = left_g**2 / (left_h + SHRINK) + (total_g - left_g) ** 2 / (total_h - left_h + SHRINK)
    cut = int(np.argmax(gains)) + 1
    if gains[cut - 1] <= own + 1e-9:
        return value, own
    left, left_gain = _leaves(gradient[:cut], curvature[:cut], depth - 1)
    right, right_gain = _leaves(gradient[cut:], curvature[cut:], depth - 1)
    return np.concatenate([left, right]), left_gain + right_gain


def _pair_leaves(gradient: np.ndarray, curvature: np.ndarray) -> tuple[np.ndarray, float]:
    """The same over a grid: the best cut of one measure, then a tree of the other on each side."""
    best, best_gain = np.zeros_like(gradient), -1.0
    for turned in (False, True):
        g, h = (gradient.T, curvature.T) if turned else (gradient, curvature)
        for cut in range(1, len(g)):
            sides = [_leaves(g[part].sum(axis=0), h[part].sum(axis=0), 1) for part in (slice(cut), slice(cut, None))]
            gain = sides[0][1] + sides[1][1]
            if gain > best_gain:
                grid = np.concatenate([np.tile(sides[0][0], (cut, 1)), np.tile(sides[1][0], (len(g) - cut, 1))])
                best, best_gain = (grid.T if turned else grid), gain
    return best, best_gain


@dataclass
class AdditiveModel:
    """Bin edges and look-up tables."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    intercept: float
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
        """Learn the tables from rows of measures and labels 0 and 1.  Without rows every score is 0.5."""
        columns = range(values.shape[1])
        if not len(values):
            return cls([np.zeros(0)] * len(columns), [np.zeros(1)] * len(columns), 0.0)

        def edges(n: int) -> list[np.ndarray]:
            return [np.unique(np.quantile(values[:, f], np.arange(1, n) / n)) for f in columns]

        share = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(edges(BINS), [], float(np.log(share / (1 - share))), edges(PAIR_BINS))
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        bins = [np.searchsorted(e, values[:, f], "right") for f, e in enumerate(model.edges)]
        coarse = [np.searchsorted(e, values[:, f], "right") for f, e in enumerate(model.pair_edges)]
        total = np.full(len(values), model.intercept)

        def errors() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(rounds):
            for f in columns:
                gradient, curvature = (np.bincount(bins[f], x, len(model.tables[f])) for x in errors())
                step = RATE * _leaves(gradient, curvature, 2)[0]
                model.tables[f] += step
                total += step[bins[f]]

        def grids(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
            shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
            cell = coarse[a] * shape[1] + coarse[b]
            return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in errors())

        gains = {pair: _pair_leaves(*grids(*pair))[1] for pair in combinations(columns, 2)}
        chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
        model.pairs = {(a, b): np.zeros((len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)) for a, b in chosen}
        for _ in range(rounds // 4):
            for a, b in chosen:
                step = RATE * _pair_leaves(*grids(a, b))[0]
                model.pairs[a, b] += step
                total += step[coarse[a], coarse[b]]
        return model

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row of measures."""
        total = np.full(len(values), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], values[:, f], "right")]
        coarse = [np.searchsorted(e, values[:, f], "right") for f, e in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def train(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "quality",
    sampled: int = SAMPLED_ROWS,
) -> AdditiveModel:
    """Fit the model to about ``sampled`` rows of ``labels``; rows without a label are left out."""
    labelled = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    one_in = labelled.count() // sampled + 1
    sample = labelled.where(F.pmod(F.xxhash64(doc_id), F.lit(one_in)) == 0).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")
    )
    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_body"))
    joined = texts.join(F.broadcast(sample), "_id")
    rows = with_measures(joined, "_body", "_label").orderBy("_label", "measures").toPandas()
    width = len(measures(F.lit(""), F.array(F.lit(""))))
    values = np.array(rows["measures"].tolist(), float).reshape(-1, width)
    return AdditiveModel.fit(values, rows["_label"].to_numpy(float))


def score_documents(
    documents: DataFrame, model: AdditiveModel, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, one row per input row."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score(np.array(part.tolist(), float).reshape(len(part), -1)))

    texts = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_body"))
    measured = with_measures(texts, "_body", "_id")
    return measured.select(F.col("_id").alias("doc_id"), score("measures").alias("score"))
