"""Benchmark passages in training documents.

Documents and test items meet on *seeds*: pairs of neighbouring words of an
item.  Where enough seeds of an item lie close together, the words around them
are aligned with it (Smith-Waterman: a match scores 2, a different, missing or
additional word -1).  The best local alignment, as a share of what the whole
item would score, tells copies with edits from chance meetings.  An excerpt of
a long item counts by its own length instead: it must score as much as 20 equal
words and hold at least four more equal words than edits.

No copy is lost before it is aligned.  With ``m`` matches and ``e`` edits, an
alignment keeps at least ``m - e - 1`` seeds.  If it scores the share ``t`` of
an item of ``n`` words, ``2m - e >= 2tn`` and ``m <= n``, so that at least
``(2t - 1)n - 1`` seeds are left.  Fewer meetings are not aligned.

The documents are read once for each block of test items and never shuffled.
Blocks are of bounded size and each is sent to all tasks in turn, so a large
benchmark costs more passes and not more memory.

Words are compared in lower case (Latin letters) without ASCII punctuation.  NULL texts
count as empty.  Items of three to five words must share two seeds, since a single
common pair would reach the threshold.  Items of two words are found where both stand
together, and items of one word where they are the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portstar.llm.hashing import Words, chunks, hash_words
from portstar.llm.text import numbered, numbered_name, renamed_back, text_or_empty
from portstar.session import scratch_path

SEED_WORDS = 2
#: Share of the best possible score from which on a passage counts as copied.
THRESHOLD = 0.6
#: A passage that scores as much as this many equal words in a row is copied, however long the item.
EXCERPT_WORDS = 20
#: UTF-8 bytes of test items that one block sends to every task.
BLOCK_BYTES = 32 << 20
#: Alignments computed together.
ALIGNED_AT_ONCE = 512
#: Pairs of words up to which comparing all of an item and a passage is faster than sorting them.
COMPARED_AT_ONCE = 1 << 16

_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A") : ord("Z") + 1] += 32
#: UTF-8 writes accented Latin letters as this byte and a second one, which is 32 less for capitals.
_ACCENTED = 0xC3
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _small_letters(raw: np.ndarray) -> np.ndarray:
    """The bytes of a text with Latin capitals as small letters; other scripts stay as they are."""
    folded = _SMALL[raw]
    second = np.flatnonzero(raw[:-1] == _ACCENTED) + 1
    folded[second] += np.where(raw[second] < 0x9F, 32, 0).astype(np.uint8)
    return folded


def _words(texts: pa.Array) -> Words:
    return hash_words(texts, _SEPARATORS, _small_letters)


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word (within the text) of every run of seed length.

    A text of a single word is one shorter seed, which only another such text shares.
    """
    lengths = np.diff(words.first)
    counts = np.maximum(lengths - SEED_WORDS + 1, np.minimum(lengths, 1))
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = words.first[text] + place
    out = np.zeros(len(start), np.uint64)
    hashes = np.append(words.hashes, np.uint64(0))
    for k in range(SEED_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[start + k]
    alone = lengths == 1
    out[(np.cumsum(counts) - counts)[alone]] = words.hashes[words.first[:-1][alone]]
    return out, text, place


@dataclass
class Items:
    """A block of test items: their ids, words and seeds, sorted by hash."""

    ids: np.ndarray
    words: Words
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        words = _words(pa.array(texts, pa.large_string()))
        seeds, item, place = _grams(words)
        order = np.argsort(seeds, kind="stable")
        return cls(np.array(ids, np.int64), words, seeds[order], item[order], place[order])


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage, 1 for a complete copy.

    All pairs advance together, one word of the items at a time.  Within a row
    the cost of skipped passage words grows by one per word, which turns the
    dependence on the left neighbour into a running maximum.
    """
    wide, long = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(items), wide), np.uint64)
    item = np.zeros((len(items), long), np.uint64)
    for i, (a, b) in enumerate(zip(items, passages, strict=True)):
        item[i, : len(a)], text[i, : len(b)] = a, b
    column = np.arange(wide, dtype=np.int32)
    row = np.zeros((len(items), wide + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for k in range(long):
        word = item[:, k : k + 1]
        same = (text == word) & (word != 0)
        reached = np.maximum(row[:, :-1] + np.where(same, 2, -1), row[:, 1:] - 1)
        reached = np.maximum(reached, 0)
        row[:, 1:] = np.maximum.accumulate(reached + column, axis=1) - column
        best = np.maximum(best, row[:, 1:].max(axis=1))
    return best / (2.0 * np.array([len(a) for a in items]))


def _least_seeds(lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Seeds that a copy of an item, or an excerpt that counts, keeps at least."""
    least = np.ceil((2 * threshold - 1) * np.minimum(lengths, EXCERPT_WORDS) - 1 - 1e-9)
    return np.maximum(least, np.where((lengths > SEED_WORDS) & (lengths < 6), 2, 1))


def _meetings(items: Items, words: Words, threshold: float) -> np.ndarray:
    """Rows of text, item and first word of the passage to align, each once."""
    found, text, place = _grams(words)
    low = np.searchsorted(items.seeds, found)
    near = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == found)
    low = low[near]
    n = np.searchsorted(items.seeds, found[near], "right") - low
    at = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    item = items.item[at]
    length = np.diff(items.words.first)[item]
    # Edits move the seeds of one copy by less than the item's length, so its
    # diagonals lie in one block of that length and the next.
    diagonal = np.repeat(place[near], n) - items.place[at]
    blocks = np.stack([np.repeat(text[near], n), item, diagonal // length], axis=1)
    rows, seeds = np.unique(blocks, axis=0, return_counts=True)
    followed = (rows[1:] - rows[:-1] == [0, 0, 1]).all(axis=1)
    together = seeds.copy()
    together[:-1] += np.where(followed, seeds[1:], 0)
    lengths = np.diff(items.words.first)[rows[:, 1]]
    rows[:, 2] *= lengths
    kept = np.flatnonzero(together >= _least_seeds(lengths, threshold))
    # Items of like length are aligned together, which needs the least padding.
    return rows[kept[np.argsort(lengths[kept], kind="stable")]]


def _align(items: Items, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def passages(words: Words, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text, item, start in rows:
            own = items.words.hashes[items.words.first[item] : items.words.first[item + 1]]
            first, last = words.first[text], words.first[text + 1]
            # A copy can start before its first seed, by the words that edits moved.
            yield own, words.hashes[max(first, first + start - len(own)) : min(last, first + start + 3 * len(own))]

    def holds_enough(own: np.ndarray, passage: np.ndarray) -> bool:
        """Whether as many of the item's words occur at all as an alignment that counts must match."""
        small = len(own) * len(passage) <= COMPARED_AT_ONCE
        held = (own[:, None] == passage).any(axis=1) if small else np.isin(own, passage)
        return held.sum() >= min(threshold * len(own) - 1e-9, EXCERPT_WORDS)

    lengths = np.diff(items.words.first)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = _words(part.column("text"))
                met = _meetings(items, words, threshold)
                met = met[np.fromiter((holds_enough(*pair) for pair in passages(words, met)), bool, len(met))]
                for k in range(0, len(met), ALIGNED_AT_ONCE):
                    rows = met[k : k + ALIGNED_AT_ONCE]
                    scores = alignment_scores(*map(list, zip(*passages(words, rows), strict=True)))
                    kept = (scores >= threshold) | (scores * lengths[rows[:, 1]] >= EXCERPT_WORDS)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array(rows[kept, 0])),
                            part.column("key").take(pa.array(rows[kept, 0])),
                            pa.array(items.ids[rows[kept, 1]]),
                            pa.array(scores[kept]),
                        ],
                        ["doc_id", "key", "item_id", "score"],
                    )

    return align


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The test items, gathered in blocks of bounded size."""
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), text_or_empty(F.col(text)).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).where("id is not null").collect()
        built = Items.of([r["id"] for r in rows], [r["text"] for r in rows])
        if len(built.seeds):
            yield built


def find_copies(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    text: str = "text",
    doc_id: str = "doc_id",
    item_id: str = "item_id",
) -> DataFrame:
    """Pairs of a document and a test item that it copies: ``doc_id``, ``key``, ``item_id``, ``score``.

    Excerpts that score as much as :data:`EXCERPT_WORDS` equal words are listed below the threshold too.
    ``key`` is the hash of the document's text, which tells repeated ids apart.
    """
    body = text_or_empty(F.col(text))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("key"), body.alias("text"))
    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, key bigint, item_id bigint, score double"
    pairs = documents.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item_id, text="text"):
        pairs = pairs.union(texts.mapInArrow(_align(items, threshold), schema))
    return pairs.groupBy("doc_id", "key", "item_id").agg(F.max("score").alias("score"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``documents`` without those that copy a test item."""
    copies = find_copies(documents, benchmark, threshold, text, doc_id)
    # Spark knows the size of a stored table, and sends a small one to the documents instead of moving those.
    path = scratch_path(documents.sparkSession, "benchmark-copies")
    copies.select(F.xxhash64("doc_id", "key").alias("_row")).distinct().write.parquet(path)
    rows = documents.sparkSession.read.parquet(path)
    own_text, own_id = (F.col(numbered_name(documents, name)) for name in (text, doc_id))
    keyed = numbered(documents).withColumn("_row", F.xxhash64(own_id, F.xxhash64(text_or_empty(own_text))))
    return renamed_back(keyed.join(rows, "_row", "left_anti"), documents)
