"""Encoding and decoding of texts with a SentencePiece byte-pair model.

All new words of a batch are merged together.  Their symbols lie in one flat
array.  Each round finds the best-ranked pair of every word, merges it from left
to right wherever it stands in that word, and closes the gaps; words without a
mergeable pair leave.  A few dozen rounds finish any ordinary batch.

Merging one pair everywhere equals merging pair by pair unless the new symbol at
once forms a better or equally ranked pair with a neighbour.  Such symbols are
known from the vocabulary; their pairs are merged one at a time.

Each Python worker remembers the words it has merged, up to a fixed number of ids.  The
model file is read on the driver, whose size is checked, and sent to the tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portstar.llm.hashing import chunks
from portstar.llm.text import text_or_empty

SPACE = "▁"
NORMAL, USER_DEFINED, UNUSED, BYTE = 1, 4, 5, 6
MAX_MODEL_BYTES = 64 << 20
#: A worker forgets its words once they have this many ids (about 100 MB with their texts).
REMEMBERED_IDS = 4_000_000
NO_PAIR = np.iinfo(np.int32).max


@dataclass
class Remembered:
    """Ids of words merged before, in one growing array."""

    place: dict[str, int] = field(default_factory=dict)
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def add(self, words: list[str], counts: np.ndarray, ids: np.ndarray) -> None:
        known = len(self.place)
        self.place.update(zip(words, range(known, known + len(words)), strict=True))
        used = int(self.first[known])
        self.first = _grown(self.first, known + len(words) + 1)
        self.ids = _grown(self.ids, used + len(ids))
        self.first[known + 1 : known + len(words) + 1] = used + np.cumsum(counts)
        self.ids[used : used + len(ids)] = ids


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size``; the room doubles, so that growing stays linear."""
    if len(values) >= size:
        return values
    out = np.zeros(max(size, 2 * len(values)), values.dtype)
    out[: len(values)] = values
    return out


def gather(first: np.ndarray, counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The runs ``values[first[i] : first[i] + counts[i]]``, one after the other."""
    total = int(counts.sum())
    return values[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(total)]


class PieceModel:
    """Vocabulary and merge table of one model."""

    def __init__(self, pieces: list[tuple[str, float, int]]) -> None:
        mergeable = {p: i for i, (p, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED, UNUSED)}
        characters = sorted({c for p in mergeable for c in p if c not in mergeable})
        #: Symbols are piece ids; characters that only occur inside pieces follow.
        self.symbols = mergeable | {c: len(pieces) + i for i, c in enumerate(characters)}
        self.outside = len(pieces) + len(characters)
        scores = sorted({pieces[i][1] for i in mergeable.values()}, reverse=True)
        rank_of = {score: rank for rank, score in enumerate(scores)}
        table = []
        self.careful = np.zeros(len(pieces), bool)
        for piece, i in mergeable.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    rank = rank_of[pieces[i][1]]
                    table.append((left * self.outside + right, rank, i))
                    for part in (left, right):
                        if part < len(pieces) and rank <= rank_of[pieces[part][1]]:
                            self.careful[part] = True
        table.sort()
        self.pairs, self.ranks, self.merged = (np.array(column, np.int64) for column in zip(*table, strict=True))
        self.byte_ids = np.zeros(256, np.int32)
        for i, (piece, _, kind) in enumerate(pieces):
            if kind == BYTE:
                self.byte_ids[int(piece[1:-1], 16)] = i
        #: What each id stands for; control pieces stand for nothing.
        self.bytes_of = [b""] * len(pieces)
        for i, (piece, _, kind) in enumerate(pieces):
            if kind == BYTE:
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif kind in (NORMAL, USER_DEFINED, UNUSED):
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        runs = [p for p in mergeable if set(p) == {SPACE}]
        whole = len(runs) > 1 and sorted(map(len, runs)) == list(range(1, len(runs) + 1))
        level = len({pieces[mergeable[p]][1] for p in runs if len(p) > 1}) == 1
        # Long runs of spaces fill their longest piece from the left, so they can be cut there.
        cut = f"{SPACE}{{{len(runs)}}}(?={SPACE})|" if whole and level else ""
        self.pattern = f"{cut}{SPACE}*[^{SPACE}]+|{SPACE}+"
        self.remembered = Remembered()

    def __getstate__(self) -> dict:
        return self.__dict__ | {"remembered": Remembered()}

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Read a model that leaves texts as they are apart from a space before them."""
        from sentencepiece import sentencepiece_model_pb2

        if os.path.getsize(path) > MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        if (
            rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or not trained.byte_fallback
            or trained.model_type != trained.BPE
        ):
            raise ValueError(f"{path} is not a byte-pair model with byte fallback that keeps texts as they are")
        return cls([(p.piece, p.score, p.type) for p in model.pieces])

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.outside + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left < self.outside) & (right < self.outside)
        return np.where(found, self.ranks[at], NO_PAIR), self.merged[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in order."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        known, number = np.unique(points, return_inverse=True)
        symbol = np.array([self.symbols.get(chr(c), self.outside + c) for c in known.tolist()], np.int64)[number]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank, merged = self._pair_ranks(symbol[:-1], symbol[1:])
        rank = np.append(np.where(word[:-1] == word[1:], rank, NO_PAIR), NO_PAIR)
        merged = np.append(merged, 0)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < NO_PAIR, sizes)
            if not going.all():
                done.append((word[~going], symbol[~going]))
                word, symbol, rank, merged = word[going], symbol[going], rank[going], merged[going]
                best, sizes = best[best < NO_PAIR], sizes[best < NO_PAIR]
                if not len(word):
                    break
            chosen = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of overlapping pairs every second one counts, from the left.
            new_run = np.append(True, np.diff(chosen) > 1)
            in_run = np.arange(len(chosen)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
            first_of_word = np.append(True, word[chosen][1:] != word[chosen][:-1])
            chosen = chosen[np.where(self.careful[merged[chosen]], first_of_word, in_run % 2 == 0)]
            symbol[chosen] = merged[chosen]
            kept = np.ones(len(word), bool)
            kept[chosen + 1] = False
            changed = np.zeros(len(word), bool)
            changed[chosen] = True
            word, symbol, rank, merged, changed = (x[kept] for x in (word, symbol, rank, merged, changed))
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            after = np.minimum(at + 1, len(word) - 1)
            new_rank, merged[at] = self._pair_ranks(symbol[at], symbol[after])
            rank[at] = np.where((after > at) & (word[at] == word[after]), new_rank, NO_PAIR)
        if not done:
            return np.zeros(len(words), np.int64), np.zeros(0, np.int32)
        word, symbol = (np.concatenate(column) for column in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbol[order], len(words))

    def _with_bytes(self, word: np.ndarray, symbol: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that are no piece as their UTF-8 bytes."""
        unknown = np.flatnonzero(symbol >= len(self.bytes_of))
        if len(unknown):
            inside = {i: c for c, i in self.symbols.items() if i >= len(self.bytes_of)}
            spelled = [
                self.byte_ids[list((inside.get(s) or chr(s - self.outside)).encode())] for s in symbol[unknown].tolist()
            ]
            sizes = np.ones(len(symbol), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            at = np.repeat(np.cumsum(sizes)[unknown] - sizes[unknown], sizes[unknown])
            word, symbol = np.repeat(word, sizes), np.repeat(symbol, sizes)
            first = np.repeat(np.cumsum(sizes[unknown]) - sizes[unknown], sizes[unknown])
            symbol[at + np.arange(len(at)) - first] = np.concatenate(spelled)
        return np.bincount(word, minlength=n), symbol.astype(np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in order."""
        split = re.compile(self.pattern).findall
        pieces = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = [w for p in pieces for w in p]
        if self.remembered.first[len(self.remembered.place)] >= REMEMBERED_IDS:
            self.remembered = Remembered()
        memory = self.remembered
        new = [w for w in dict.fromkeys(words) if w not in memory.place]
        if new:
            memory.add(new, *self.merge(new))
        place = np.fromiter(map(memory.place.__getitem__, words), np.int64, len(words))
        counts = memory.first[place + 1] - memory.first[place]
        ids = gather(memory.first[place], counts, memory.ids)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, pieces)])]
        return np.diff(ends), ids

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


#: One model for each file in a Python worker, so that tasks share what it remembers.
_MODELS: dict[str, PieceModel] = {}


def _encode_batches(model, name: str, decoded: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _MODELS.get(name) or _MODELS.setdefault(name, model.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                counts, ids = own.encode(part.column("text").to_pylist())
                ends = np.concatenate([[0], np.cumsum(counts)])
                columns = {
                    "doc_id": part.column("doc_id"),
                    "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                }
                if decoded:
                    flat = ids.tolist()
                    texts = [own.decode(flat[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                    columns["decoded"] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return encode


def encode(
    documents: DataFrame, model: str, text: str = "text", doc_id: str = "doc_id", decoded: bool = False
) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, one row per input row.

    With ``decoded`` the column ``decoded`` holds the text that the ids stand
    for.  NULL texts count as empty and have no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceModel.from_file(model))
    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, ids array<int>" + ", decoded string" * decoded
    return documents.select(F.col(doc_id).alias("doc_id"), text_or_empty(F.col(text)).alias("text")).mapInArrow(
        _encode_batches(shared, model, decoded), schema
    )
