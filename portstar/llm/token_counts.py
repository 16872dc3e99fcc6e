"""Token counts of texts under a byte-level byte-pair vocabulary.

Counting needs no token ids.  A piece of text starts as its bytes, and every
merge of two neighbours removes one symbol, so its count is the number of bytes
minus the number of merges.  Merges are found with a heap of mergeable pairs,
ordered by rank and then by position, over a linked list of symbols; a piece of
n bytes takes n log n steps however long it is.

The vocabulary is read from a ``tokenizers`` JSON file on the driver, whose size
is checked, and sent to the tasks.  Most pieces repeat, so each Python worker
remembers the counts of short ones up to a fixed number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portstar.llm.hashing import chunks
from portstar.llm.text import text_or_empty

#: How the vocabulary's pre-tokenizer splits text into pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_VOCABULARY_BYTES = 64 << 20
REMEMBERED = 1_000_000
#: Longer pieces hardly repeat and would fill the memory.
REMEMBERED_LENGTH = 64


def _byte_symbols() -> dict[str, int]:
    """Character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class PairCounter:
    """Counts tokens with the merges of one vocabulary."""

    ranks: dict[tuple[int, int], tuple[int, int]]
    """Rank and resulting symbol of each pair of symbols; symbols below 256 are bytes."""
    special: tuple[str, ...] = ()
    remembered: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> PairCounter:
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        symbol_bytes = _byte_symbols()
        symbols: dict[str, int] = dict(symbol_bytes)
        ranks = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            joined = symbols.setdefault(left + right, 256 + rank)
            ranks[symbols[left], symbols[right]] = (rank, joined)
        special = tuple(t["content"] for t in content.get("added_tokens", ()))
        return cls(ranks, special)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special, "remembered": {}}

    def count_piece(self, piece: bytes) -> int:
        """Number of tokens of one piece."""
        ranks = self.ranks
        symbols = list(piece)
        n = len(symbols)
        heap = [(pair[0], i, pair[1]) for i in range(n - 1) if (pair := ranks.get((symbols[i], symbols[i + 1])))]
        if not heap:
            return n
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = 0
        while heap:
            rank, left, joined = heappop(heap)
            right = after[left]
            # The pair may have changed since it was put on the heap.
            if symbols[left] < 0 or right >= n or ranks.get((symbols[left], symbols[right])) != (rank, joined):
                continue
            merges += 1
            symbols[left], symbols[right] = joined, -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if pair := ranks.get((joined, symbols[following])):
                    heappush(heap, (pair[0], left, pair[1]))
            previous = before[left]
            if previous >= 0 and (pair := ranks.get((symbols[previous], joined))):
                heappush(heap, (pair[0], previous, pair[1]))
        return n - merges

    def _count_new(self, piece: str) -> int:
        count = self.count_piece(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[piece] = count
        return count

    def count(self, text: str) -> int:
        """Number of tokens of a text; special strings inside it are one token each."""
        total = 0
        parts = [text]
        if any(s in text for s in self.special):
            parts = regex.split("|".join(map(regex.escape, self.special)), text)
            total = len(parts) - 1
        known = self.remembered.get
        for part in parts:
            pieces = _PIECES(part)
            counts = list(map(known, pieces))
            if None in counts:
                counts = [self._count_new(p) if c is None else c for p, c in zip(pieces, counts, strict=True)]
            total += sum(counts)
        return total


_PIECES = regex.compile(SPLIT).findall
#: One counter for each vocabulary file in a Python worker, so that tasks share what it remembers.
_COUNTERS: dict[str, PairCounter] = {}


def _count_batches(counter, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _COUNTERS.get(name) or _COUNTERS.setdefault(name, counter.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                counts = [own.count(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return count


def count_tokens(
    documents: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document, one row per input row.

    NULL texts count as empty and have no tokens.
    """
    spark = documents.sparkSession
    counter = spark.sparkContext.broadcast(PairCounter.from_file(vocabulary))
    body = text_or_empty(F.col(text))
    id_type = documents.schema[doc_id].dataType.simpleString()
    return documents.select(
        F.col(doc_id).alias("doc_id"), F.octet_length(body).cast("bigint").alias("n_bytes"), body.alias("text")
    ).mapInArrow(_count_batches(counter, vocabulary), f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
