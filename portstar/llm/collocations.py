"""Phrases whose words occur together far more often than apart, by language.

The counts come from a weighted graph of overlapping phrases.  Every word of a
piece of text starts one edge: the longest phrase of up to ``longest`` words
from there.  The weight of an edge counts its occurrences.  An edge leads from
the node of its first words to the next word's edge, so the flow out of a node
counts the node's own phrase.  Near the end of a piece the edges are shorter;
they end in the nodes themselves and complete their flow.  Thus one count of the
longest phrases gives all shorter ones, down to the empty phrase, whose flow is
the number of words.

A phrase whose whole flow runs through one longer phrase lies on a path without
branches.  The path is compacted: only the longer phrase is reported.

Before the edges are counted, pairs of neighbouring words are, in buckets.  No
frequent phrase holds a rare pair, so edges end there as at the end of a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portstar.llm.bucket_sets import COUNT_SCHEMA, BucketSet, count_buckets
from portstar.llm.hashing import Places, chunks, mix, place_words, seed_of
from portstar.session import scratch_path

LONGEST = 5
MINIMUM = 100
BEST = 2000
UNKNOWN = "und"

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS.encode())] = True
_BETWEEN = _ENDS.copy()
_BETWEEN[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

EDGE_SCHEMA = "lang string, phrase string, n bigint"
#: Bytes of phrases that a task gathers before it counts them.
GATHERED = 8 << 20


def find_collocations(
    documents: DataFrame, longest: int = LONGEST, minimum: int = MINIMUM, best: int = BEST, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of every language by score, with their counts.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line ends; words
    lie between spaces and tabs.  A phrase of 2 to ``longest`` words that occurs
    ``minimum`` times is cut after each of its words.  A cut scores 1000 times
    the phrase's count over the count expected if its two sides were
    independent, rounded down, and the lowest cut counts (of equal ones the
    first).  Equal scores rank by count, then by phrase.

    A NULL text is empty, and a NULL language counts as ``und``.  Repeated
    documents count each time.  Other columns are ignored.  An empty table
    gives an empty result.
    """
    texts = documents.select(
        F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang")
    )
    nodes = count_phrases(texts, longest, minimum)
    words = F.size("words")
    phrases = nodes.where(words > 1)
    cuts = _unabsorbed(phrases).select(
        "lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), words - 1)).alias("k")
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _joined("words", F.lit(1), F.col("k")).alias("left"),
        _joined("words", F.col("k") + 1, words).alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(nodes.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    cuts = cuts.join(nodes.where(F.col("phrase") == "").select("lang", F.col("f").alias("n")), "lang")
    scored = cuts.withColumn("score", exact_score("a", "n", "l", "r"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= best)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def count_phrases(texts: DataFrame, longest: int, minimum: int) -> DataFrame:
    """Every phrase that occurs ``minimum`` times: ``lang, phrase, words, f``; the empty phrase counts all words."""
    spark = texts.sparkSession
    counts = texts.mapInArrow(lambda batches: count_buckets(_pairs(batches), minimum), COUNT_SCHEMA)
    frequent = spark.sparkContext.broadcast(BucketSet.frequent(counts, minimum))
    edges = texts.mapInArrow(_edge_task(frequent, longest), EDGE_SCHEMA)
    edges = edges.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", F.split("phrase", " "))
    lengths = F.sequence(F.lit(0), F.size("words"))
    flow = edges.select("lang", "n", F.explode(F.transform(lengths, lambda k: F.slice("words", F.lit(1), k))).alias("words"))
    flow = flow.groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.sum("n").alias("f"))
    path = f"{scratch_path(spark, 'phrases')}/nodes"
    flow.where(F.col("f") >= minimum).write.parquet(path)
    return spark.read.schema("lang string, phrase string, f bigint").parquet(path).withColumn("words", F.split("phrase", " "))


def exact_score(a: str, n: str, left: str, right: str) -> Column:
    """``floor(1000 * a * n / (left * right))`` in whole numbers of 38 digits."""
    return F.expr(
        f"(cast(1000 * {a} as decimal(19, 0)) * cast({n} as decimal(19, 0)))"
        f" div (cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))"
    )


def _joined(words: str, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(words, start, end - start + 1), " ")


def _unabsorbed(phrases: DataFrame) -> DataFrame:
    """Phrases that some occurrence leaves, on either side, for another word than the rest do.

    A phrase within a longer one of equal count lies, with the same count, in
    one that is a single word longer, so those suffice.
    """
    size = F.size("words")
    parts = F.array(_joined("words", F.lit(1), size - 1), _joined("words", F.lit(2), size))
    longer = phrases.where(size > 2).select("lang", F.explode(parts).alias("phrase"), F.col("f").alias("through"))
    through = longer.groupBy("lang", "phrase").agg(F.max("through").alias("through"))
    joined = phrases.join(through, ["lang", "phrase"], "left")
    return joined.where(F.col("through").isNull() | (F.col("through") < F.col("f"))).drop("through")


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Places, np.ndarray, np.ndarray]]:
    """Languages, word places, hashes of every word with the next, and whether both lie in one piece."""
    for batch in batches:
        for part in chunks(batch, "text"):
            places = place_words(part.column("text"), _BETWEEN, _LOWER)
            if len(places.begin) == 0:
                continue
            languages = part.column("lang").dictionary_encode()
            seeds = np.array([seed_of(name) for name in languages.dictionary.to_pylist()], np.uint64)
            text = places.texts()
            piece = np.cumsum(_ENDS[places.data])[places.begin]
            together = np.append((text[1:] == text[:-1]) & (piece[1:] == piece[:-1]), False)
            words = places.hashes()
            seed = seeds[languages.indices.to_numpy()[text]]
            yield languages, places, mix(words * np.uint64(3) + np.roll(words, -1) + seed), together


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for _, _, pairs, together in _placed(batches):
        yield pairs[together]


def _edge_task(frequent: Broadcast, longest: int):
    """A task that counts, for every word, the longest phrase from there without a rare pair."""

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, numbers = [], 0, {}
        for languages, places, pairs, together in _placed(batches):
            linked = together
            linked[together] = frequent.value.holds(pairs[together])
            # Links that follow each word without a gap, up to the longest phrase.
            last = np.arange(len(linked))
            ahead = linked.copy()
            for step in range(1, longest):
                last += ahead
                ahead[:-step] &= linked[step:]
                ahead[-step:] = False
            phrases = _phrases(places, last)
            number = np.array([numbers.setdefault(name, len(numbers)) for name in languages.dictionary.to_pylist()], np.int32)
            number = number[languages.indices.to_numpy()]
            held.append(pa.table({"lang": np.repeat(number, np.diff(places.first)), "phrase": phrases}))
            size += phrases.nbytes
            if size >= GATHERED:
                yield from _counted(held, list(numbers))
                held, size = [], 0
        if held:
            yield from _counted(held, list(numbers))

    return count_edges


def _phrases(places: Places, last: np.ndarray) -> pa.Array:
    """For every word, the words from it to ``last`` with one space between them."""
    lengths = places.end - places.begin + 1
    starts = np.cumsum(lengths) - lengths
    spaced = places.data[np.arange(lengths.sum()) + np.repeat(places.begin - starts, lengths)]
    spaced[starts + lengths - 1] = 32
    sizes = starts[last] + lengths[last] - 1 - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = spaced[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _counted(held: list[pa.Table], names: list[str]) -> Iterator[pa.RecordBatch]:
    counted = pa.concat_tables(held).group_by(["lang", "phrase"]).aggregate([([], "count_all")])
    for part in counted.to_batches(max_chunksize=50_000):
        columns = [pa.array(names).take(part["lang"]), part["phrase"].cast(pa.string()), part["count_all"]]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
