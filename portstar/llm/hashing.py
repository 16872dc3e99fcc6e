"""Word and shingle hashes of many texts at once, computed on Arrow buffers with numpy.

The UTF-8 bytes of a batch form one array.  A polynomial over the bytes gives
every word's hash from two prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 512 << 10

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": _powers(BASE, 1 << 12), "down": _powers(INVERSE, 1 << 12)}


def _power_table(which: str, n: int) -> np.ndarray:
    """Powers 0 to n, kept between batches."""
    if len(_POWERS[which]) <= n:
        _POWERS[which] = _powers(BASE if which == "up" else INVERSE, n)
    return _POWERS[which]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Hashes of the words of several texts, in order; text i has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def shingles(self, n: int) -> Words:
        """Hashes of every ``n`` consecutive words; a shorter text is one shingle, an empty one none."""
        lengths = np.diff(self.first)
        counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
        first = np.concatenate([[0], np.cumsum(counts)])
        if not counts.sum():
            return Words(np.zeros(0, np.uint64), first)
        text = np.repeat(np.arange(len(counts)), counts)
        start = np.arange(first[-1]) - first[text] + self.first[text]
        end = self.first[text + 1]
        out = np.zeros(first[-1], np.uint64)
        last = len(self.hashes) - 1
        for k in range(n):
            word = self.hashes[np.minimum(start + k, last)] * _power_table("up", n)[k + 1]
            out += word if k == 0 else np.where(start + k < end, word, np.uint64(0))
        out = mix(out)
        return Words(out, first)


def hash_words(
    texts: pa.Array, separators: np.ndarray = _WHITE, fold: Callable[[np.ndarray], np.ndarray] | None = None
) -> Words:
    """Hash the words of every text: runs of bytes that are not ``separators``.

    ``fold`` changes the bytes of all texts before hashing, for example to lower
    case, and keeps their number.  NULL counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    # A separator after every text keeps words of neighbouring texts apart.
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
    starts = offsets - offsets[0]
    if not size:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    letter = ~separators[raw]
    edge = np.zeros(size + 1, bool)
    edge[starts[:-1]] = True
    begins = letter & (edge[:-1] | np.concatenate([[True], ~letter[:-1]]))
    ends = letter & (np.concatenate([edge[1:-1], [True]]) | np.concatenate([~letter[1:], [True]]))
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = (raw if fold is None else fold(raw)).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _power_table("up", size)[:size], dtype=np.uint64)])
    hashes = mix((sums[end] - sums[begin]) * _power_table("down", size)[begin])
    return Words(hashes, np.searchsorted(begin, starts))


def chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts together hold about :data:`CHUNK_BYTES`."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Places:
    """Where the words of several texts lie.

    ``data`` holds the folded bytes of all texts and one more; word i is
    ``data[begin[i] : end[i]]``.  ``first`` counts words as in :class:`Words`.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of every word's bytes."""
        size = len(self.data)
        codes = (self.data.astype(np.uint64) + np.uint64(1)) * _power_table("up", size)[:size]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        return mix((sums[self.end] - sums[self.begin]) * _power_table("down", size)[self.begin])

    def texts(self) -> np.ndarray:
        """The number of the text that every word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def place_words(texts: pa.Array, separators: np.ndarray = _WHITE, fold: np.ndarray | None = None) -> Places:
    """Find the words of every text as :func:`hash_words` does, and keep their places."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    starts = offsets - offsets[0]
    size = int(starts[-1])
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if size else np.zeros(0, np.uint8)
    edge = np.zeros(size + 1, bool)
    edge[starts] = True
    letter = np.concatenate([[False], ~separators[raw], [False]])
    begin = np.flatnonzero(letter[1:-1] & (edge[:-1] | ~letter[:-2]))
    end = np.flatnonzero(letter[1:-1] & (edge[1:] | ~letter[2:])) + 1
    folded = np.append(raw if fold is None else fold[raw], np.uint8(0))
    return Places(folded, begin, end, np.searchsorted(begin, starts))


def seed_of(value: object) -> np.uint64:
    """A number for a value such as a language name, to keep hashes of different values apart."""
    return np.uint64(int.from_bytes(blake2b(str(value).encode(), digest_size=8).digest(), "little"))
