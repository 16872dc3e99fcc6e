"""Removes passages that already occur in an earlier document.

A window is a run of ``length`` words.  Every word is removed that lies in a
window whose words also stand, in the same order, in a document with a smaller
id.  Comparing all windows of a corpus would shuffle it many times over, so the
texts are first recompressed: round by round, runs of one token and pairs of
neighbouring tokens get names, which are tokens of the next round.  A name is
computed from what it stands for, so all tasks give equal passages equal names,
and which tokens pair up depends on their names alone.  Inside a repeated passage
the names are therefore the same wherever it stands; only near its ends do they
depend on the surroundings, and how far is recorded for every name.

A window that holds the name of several words which no other document has is not
repeated.  Those names are counted first.  Only windows without such a name are
compared, word for word by 96-bit hashes: the first document of every one is told
to keep it, and all others remove it.  No task meets all documents that share a
passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from portstar.llm.bucket_sets import COUNT_SCHEMA, BucketSet, count_buckets
from portstar.llm.hashing import Places, chunks, mix, place_words
from portstar.llm.text import numbered, numbered_name

LENGTH = 13
ROUNDS = 4
#: A name for this many words is not paired any further.
TALL = 3

_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``documents`` with the columns ``kept`` (remaining words, one space apart), ``n_words`` and ``n_removed``.

    Windows are judged on the input, so a passage is removed even where an
    earlier document loses it too.  Windows never reach across documents.

    * A NULL text, an empty one, and one shorter than a window lose nothing.
    * Repeats within one document, or in rows of equal ids, stay.
    * A NULL id counts as larger than all others.
    * Other columns are carried along; one named like a result is replaced.
    * An empty table gives an empty result.
    """
    carried = numbered(documents)
    column, key_column = numbered_name(documents, text), numbered_name(documents, key)
    texts = carried.select(F.col(key_column).alias("key"), F.col(column).cast("string").alias("text"))
    spark = documents.sparkSession
    counts = texts.select("text").mapInArrow(lambda batches: count_buckets(_tall_names(batches), 2), COUNT_SCHEMA)
    shared = spark.sparkContext.broadcast(BucketSet.frequent(counts, 2))

    fields = [texts.schema["key"], StructField("window", LongType()), StructField("more", IntegerType())]
    windows = texts.mapInArrow(_window_task(shared, length), StructType(fields))
    first = windows.groupBy("window", "more").agg(F.min("key").alias("key"))
    owned = first.groupBy("key").agg(F.collect_list("window").alias("_owned")).withColumnRenamed("key", "_key")
    joined = carried.join(owned, F.col(key_column).eqNullSafe(F.col("_key")), "left").drop("_key")

    results = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    names = [field.name for field in results]
    schema = StructType([*carried.schema.fields, *results])
    removed = joined.mapInArrow(_removal_task(shared, length, column, carried.columns), schema)
    kept = [F.col(f"_carried_{i}").alias(name) for i, name in enumerate(documents.columns) if name not in names]
    return removed.select(*kept, *names)


@dataclass
class Names:
    """Names of passages, the words that decided each (from ``begin`` to ``end``), and the weight of each."""

    name: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    weight: np.ndarray

    def take(self, rows: np.ndarray) -> Names:
        return Names(self.name[rows], self.text[rows], self.begin[rows], self.end[rows], self.weight[rows])


def recompress(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS, tall: int = TALL) -> Names:
    """The names of ``tall`` words or more after some rounds of naming runs and pairs.

    A run takes the name and weight of its token, so that a passage which
    begins or ends within a run still gives the same names.
    """
    places = np.arange(len(words))
    now = Names(words, text, places, places + 1, np.ones(len(words), np.int64))
    for number in range(rounds):
        now = _join_runs(now)
        n = len(now.name)
        if n < 2:
            break
        near = now.text[1:] == now.text[:-1]
        open_ = now.weight < tall
        left = (now.name >> np.uint64(number) & np.uint64(1)).astype(bool)
        # A token of the left class looks at the next one, the others at the one before.
        other = np.where(left, np.arange(1, n + 1), np.arange(-1, n - 1))
        exists = np.where(left, np.append(near, False), np.concatenate([[False], near]))
        other = np.clip(other, 0, n - 1)
        begin = np.where(exists, np.minimum(now.begin, now.begin[other]), now.begin - ~left)
        end = np.where(exists, np.maximum(now.end, now.end[other]), now.end + left)
        now.begin, now.end = np.where(open_, begin, now.begin), np.where(open_, end, now.end)
        pairs = np.flatnonzero(near & left[:-1] & ~left[1:] & open_[:-1] & open_[1:])
        now.name = now.name.copy()
        now.name[pairs] = mix(now.name[pairs] * _LEFT + now.name[pairs + 1] * _RIGHT)
        now.weight[pairs] += now.weight[pairs + 1]
        now.begin[pairs] = np.minimum(now.begin[pairs], now.begin[pairs + 1])
        now.end[pairs] = np.maximum(now.end[pairs], now.end[pairs + 1])
        rest = np.ones(n, bool)
        rest[pairs + 1] = False
        now = now.take(np.flatnonzero(rest))
    return now.take(np.flatnonzero(now.weight >= tall))


def _join_runs(now: Names) -> Names:
    same = (now.name[1:] == now.name[:-1]) & (now.text[1:] == now.text[:-1])
    if not same.any():
        return now
    starts = np.flatnonzero(np.concatenate([[True], ~same]))
    joined = now.take(starts)
    joined.begin = np.minimum.reduceat(now.begin, starts)
    joined.end = np.maximum.reduceat(now.end, starts)
    return joined


def _tall_names(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The names of every text, each once."""
    for batch in batches:
        for part in chunks(batch, "text"):
            places = place_words(part.column("text"))
            names = recompress(places.hashes(), places.texts())
            order = np.lexsort((names.text, names.name))
            name, text = names.name[order], names.text[order]
            yield name[np.concatenate([[True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])])[: len(name)]]


def _open_windows(places: Places, shared: BucketSet, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the windows that may be repeated, and two hashes of their words."""
    words, text = places.hashes(), places.texts()
    n = len(words)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    names = recompress(words, text)
    alone = names.take(np.flatnonzero(~shared.holds(names.name) & (names.end - names.begin <= length)))
    ruled_out = np.zeros(n + 2, np.int64)
    np.add.at(ruled_out, np.maximum(alone.end - length, 0), 1)
    np.add.at(ruled_out, np.maximum(alone.begin, -1) + 1, -1)
    starts = np.flatnonzero((np.cumsum(ruled_out)[: n - length + 1] == 0) & (text[: n - length + 1] == text[length - 1 :]))
    one, two = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for k in range(length):
        word = words[starts + k]
        one = one * _LEFT + word
        two = (two ^ word) * _RIGHT
        two ^= two >> np.uint64(29)
    return starts, mix(one), (two >> np.uint64(32)).astype(np.uint32)


def _window_task(shared: Broadcast, length: int):
    """A task that lists the windows of every document which may be repeated, each once."""

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                places = place_words(part.column("text"))
                starts, window, more = _open_windows(places, shared.value, length)
                key = part.column("key").take(pa.array(places.texts()[starts]))
                columns = [key, pa.array(window.view(np.int64)), pa.array(more.view(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "window", "more"])

    return list_windows


def _removal_task(shared: Broadcast, length: int, column: str, carried: list[str]):
    """A task that removes the windows which a document does not own."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, column):
                places = place_words(part.column(column))
                starts, window, _ = _open_windows(places, shared.value, length)
                text = places.texts()
                repeated = ~_owned(part.column("_owned"), text[starts], window)
                covered = np.zeros(len(text) + length + 1, np.int64)
                np.add.at(covered, starts[repeated], 1)
                np.add.at(covered, starts[repeated] + length, -1)
                removed = np.cumsum(covered)[: len(text)] > 0
                n = len(part)
                results = [
                    _joined_words(places, text, ~removed, n),
                    pa.array(np.diff(places.first).astype(np.int64)),
                    pa.array(np.bincount(text[removed], minlength=n).astype(np.int64)),
                ]
                columns = [part.column(name) for name in carried]
                yield pa.RecordBatch.from_arrays([*columns, *results], [*carried, "kept", "n_words", "n_removed"])

    return remove


def _owned(lists: pa.Array, text: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Whether each window is in the list of its text."""
    result = np.zeros(len(window), bool)
    edges = np.searchsorted(text, np.arange(len(lists) + 1))
    for i in np.flatnonzero(np.diff(edges)):
        owned = lists[int(i)].values
        if owned is not None:
            rows = slice(edges[i], edges[i + 1])
            result[rows] = np.isin(window[rows].view(np.int64), owned.to_numpy())
    return result


def _joined_words(places: Places, text: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen words of each of ``n`` texts with one space between them."""
    begin, lengths, text = places.begin[chosen], (places.end - places.begin + 1)[chosen], text[chosen]
    starts = np.cumsum(lengths) - lengths
    data = places.data[np.arange(lengths.sum()) + np.repeat(begin - starts, lengths)]
    data[starts + lengths - 1] = 32
    # The space after a text's last word is left out.
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    data = np.delete(data, (starts + lengths - 1)[last])
    sizes = np.bincount(text, lengths, n).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(np.maximum(sizes - 1, 0))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
