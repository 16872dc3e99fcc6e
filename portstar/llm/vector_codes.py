"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are refined by a few rounds of assigning and averaging.  From the
second assignment on, most distances need not be computed.  A table keeps, for
every part of every vector, its ``b`` closest entries with lower bounds of
their distances, in order, and one outer bound for all other entries.  When
the entries move, the bounds shrink by the moves.  An assignment whose own
distance stays below every bound is still right; the others are compared in
whole numbers, first with the ``b`` listed entries and, if the outer bound does
not rule out the rest, with all of them.  Each batch keeps only as many entries
for the next assignment as its parts needed in this one.

All arithmetic that decides a result is exact, so neither the number of tasks
nor a repeated task changes any code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from portstar.llm.text import numbered, numbered_name
from portstar.session import scratch_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Components become whole numbers of this part of 1.
SCALE = 256
#: Share of a batch's parts whose search must be covered by the entries kept for the next assignment.
COVERED = 0.95
#: Vectors compared at once with all entries.
BLOCK = 2048

STATE = ("_components", "_nearest", "_lower", "_outer", "_sums")


@dataclass
class Codes:
    """Coded vectors and the codebooks behind them.

    ``vectors`` has the columns of the input without the vector, then ``code``
    (entry per part) and ``error`` (squared distance to the coded vector, in
    scaled whole numbers).  ``codebooks`` has the shape parts, entries, components.
    """

    vectors: DataFrame
    codebooks: np.ndarray


def compress(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> Codes:
    """Code every usable vector with codebooks learned from all of them.

    The codebooks start as the parts of the ``entries`` vectors with the
    smallest keys (NULL keys last; equal keys by their vectors).

    * A NULL vector, one with a NULL, NaN or infinite component, and one whose
      length differs from that of the vector with the smallest key has no code;
      its row is left out.
    * A length that ``parts`` does not divide is filled up with zeros.
    * Components are held to a range in which squared distances fit 64 bits
      (for 64 components up to half a million, far beyond any embedding).
    * Fewer vectors than ``entries`` give smaller codebooks.  An empty table
      gives an empty result and empty codebooks.
    * Other columns are carried along; one named ``code`` or ``error`` is replaced.
    """
    carried = numbered(vectors)
    column, key_column = numbered_name(vectors, vector), numbered_name(vectors, key)
    values = F.col(column)
    usable = carried.where(
        values.isNotNull()
        & (F.size(values) > 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    first = usable.orderBy(F.col(key_column).asc_nulls_last(), values).select(values.alias("v")).limit(entries).collect()
    length = len(first[0].v) if first else parts
    start = [row.v for row in first if len(row.v) == length]
    usable = usable.where(F.size(values) == length)

    shape = _Shape(parts, -(-length // parts), length)
    codebooks = shape.split(np.array(start, np.float64).reshape(-1, length)).transpose(1, 0, 2)
    spark = vectors.sparkSession
    root = scratch_path(spark, "vector-codes")
    state, moves = usable, None
    for number in range(rounds if start else 0):
        search = _search_task(state.columns, column, shape, codebooks, moves, final=False)
        fields = [StructField(f.name, f.dataType) for f in usable.drop(column).schema]
        fields += [StructField(name, BinaryType()) for name in STATE[:-1]]
        fields.append(StructField(STATE[-1], ArrayType(LongType())))
        path = f"{root}/bounds-{number}"
        state.mapInArrow(search, StructType(fields)).write.option("compression", "zstd").parquet(path)
        written = spark.read.schema(StructType(fields)).parquet(path)
        moved = _averages(written.where(F.col("_sums").isNotNull()), codebooks)
        moves, codebooks = np.sqrt(((moved - codebooks).astype(np.float64) ** 2).sum(2)) * (1 + 1e-9), moved
        state = written.where(F.col("_components").isNotNull()).drop("_sums")

    fields = [StructField(f.name, f.dataType) for f in usable.drop(column).schema]
    fields += [StructField("code", ArrayType(IntegerType())), StructField("error", LongType())]
    coded = state.mapInArrow(
        _search_task(state.columns, column, shape, codebooks, moves, final=True), StructType(fields)
    )
    kept = [(i, name) for i, name in enumerate(vectors.columns) if name not in (vector, "code", "error")]
    return Codes(coded.select(*[F.col(f"_carried_{i}").alias(name) for i, name in kept], "code", "error"), codebooks)


@dataclass(frozen=True)
class _Shape:
    parts: int
    width: int
    length: int

    def split(self, values: np.ndarray) -> np.ndarray:
        """Rows of components as whole numbers, cut into parts."""
        limit = np.floor(np.sqrt(2.0**60 / (self.parts * self.width)))
        whole = np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)
        filled = np.zeros((len(whole), self.parts * self.width), np.int64)
        filled[:, : self.length] = whole
        return filled.reshape(-1, self.parts, self.width)


def _averages(sums: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry moved to the floored mean of its parts; unused entries stay."""
    parts, entries, width = codebooks.shape
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    added = sums.select(F.posexplode("_sums").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n"))
    for row in added.where("n <> 0").collect():
        totals[row.place] = row.n
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, -1:]
    return np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)


def _search_task(columns: list[str], column: str, shape: _Shape, codebooks: np.ndarray, moves: np.ndarray | None, final: bool):
    """A task that assigns every part of its vectors, and either keeps bounds and sums or returns codes."""
    carried = [name for name in columns if name not in (column, *STATE)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((shape.parts, codebooks.shape[1], shape.width + 1), np.int64)
        empty = None
        for batch in batches:
            for piece in _equal_widths(batch) if moves is not None else [batch]:
                empty = piece.slice(0, 0)
                if not len(piece):
                    continue
                if moves is None:
                    values = piece.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    components, bounds = shape.split(values.reshape(len(piece), -1)), None
                else:
                    components = _unpack(piece, "_components", np.int32, (shape.parts, shape.width)).astype(np.int64)
                    bounds = (
                        _unpack(piece, "_nearest", np.uint16, (shape.parts, -1)),
                        _unpack(piece, "_lower", np.float16, (shape.parts, -1)),
                        _unpack(piece, "_outer", np.float16, (shape.parts,)),
                    )
                listed, lower, outer, error = _assign_parts(components, codebooks, bounds, moves)
                kept = [piece.column(name) for name in carried]
                if final:
                    code = pa.array(list(listed[:, :, 0].astype(np.int32)), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*kept, code, pa.array(error)], [*carried, "code", "error"])
                    continue
                for p in range(shape.parts):
                    nearest = listed[:, p, 0].astype(np.int64)
                    sums[p, :, -1] += np.bincount(nearest, minlength=sums.shape[1])
                    for c in range(shape.width):
                        # Whole numbers below 2^53, so these float sums are exact.
                        added = np.bincount(nearest, components[:, p, c].astype(np.float64), sums.shape[1])
                        sums[p, :, c] += added.astype(np.int64)
                packed = [_pack(components.astype(np.int32)), _pack(listed), _pack(lower), _pack(outer)]
                none = pa.nulls(len(piece), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*kept, *packed, none], [*carried, *STATE])
        if not final and empty is not None:
            nothing = [pa.nulls(1, empty.schema.field(name).type) for name in carried]
            nothing += [pa.nulls(1, pa.binary())] * 4
            yield pa.RecordBatch.from_arrays(
                [*nothing, pa.array([sums.ravel()], pa.list_(pa.int64()))], [*carried, *STATE]
            )

    return assign


def _assign_parts(components: np.ndarray, codebooks: np.ndarray, bounds, moves):
    """Closest entries, their lower bounds, the outer bounds, and the summed squared distance of every vector."""
    found = []
    for p in range(components.shape[1]):
        if bounds is None:
            found.append(_compare_all(components[:, p], codebooks[p], max(2, codebooks.shape[1] // 8)))
        else:
            found.append(_compare_bounds(components[:, p], codebooks[p], *[b[:, p] for b in bounds], moves[p]))
    needed = max(len(f[0][0]) if bounds is None else f[4] for f in found)
    listed, lower, outer = [], [], []
    for near, low, out, *_ in found:
        listed.append(near[:, :needed])
        lower.append(low[:, :needed])
        outer.append(np.minimum(out, low[:, needed:].min(1)) if low.shape[1] > needed else out)
    error = sum(f[3] for f in found)
    stacked = np.stack(listed, 1).astype(np.uint16)
    return stacked, _rounded_down(np.stack(lower, 1)), _rounded_down(np.stack(outer, 1)), error


def _compare_all(part: np.ndarray, codebook: np.ndarray, b: int):
    """The ``b`` closest entries by exact distances, equal ones in index order."""
    b = min(b, len(codebook))
    near, low = np.zeros((len(part), b), np.int64), np.zeros((len(part), b))
    out, error = np.full(len(part), np.inf), np.zeros(len(part), np.int64)
    for start in range(0, len(part), BLOCK):
        rows = slice(start, start + BLOCK)
        squared = ((part[rows, None, :] - codebook[None]) ** 2).sum(2)
        order = np.argsort(squared, axis=1, kind="stable")[:, : b + 1]
        distances = np.take_along_axis(squared, order, 1)
        near[rows], low[rows], error[rows] = order[:, :b], np.sqrt(distances[:, :b]), distances[:, 0]
        if distances.shape[1] > b:
            out[rows] = np.sqrt(distances[:, b])
    return near, low * (1 - 1e-9), out * (1 - 1e-9), error


def _compare_bounds(part, codebook, near, low, out, moves):
    """As :func:`_compare_all`, computing only the distances that the moved bounds leave open."""
    near = near.astype(np.int64)
    low = low.astype(np.float64) - moves[near]
    out = out.astype(np.float64) - moves.max()
    error = ((part - codebook[near[:, 0]]) ** 2).sum(1)
    own = np.sqrt(error) * (1 + 1e-9)
    # The bound of a place holds for every later place too.
    later = np.minimum.accumulate(np.column_stack([low[:, 1:], out])[:, ::-1], axis=1)[:, ::-1]
    depth = (later <= own[:, None]).sum(1)
    low[:, 0] = own * (1 - 3e-9)

    rows = np.flatnonzero(depth)
    if len(rows):
        squared = ((part[rows, None, :] - codebook[near[rows]]) ** 2).sum(2)
        order = np.lexsort((near[rows], squared), axis=1)
        squared = np.take_along_axis(squared, order, 1)
        near[rows] = np.take_along_axis(near[rows], order, 1)
        low[rows], error[rows] = np.sqrt(squared) * (1 - 1e-9), squared[:, 0]
        rows = rows[np.sqrt(squared[:, 0]) * (1 + 1e-9) >= out[rows]]
    if len(rows):
        near[rows], low[rows], out[rows], error[rows] = _compare_all(part[rows], codebook, near.shape[1])
    needed = int(np.quantile(depth, COVERED, method="higher")) + 1
    return near, low, out, error, min(max(needed, 2), near.shape[1])


def _rounded_down(bounds: np.ndarray) -> np.ndarray:
    """Half-precision numbers that never exceed the given bounds."""
    bounds = np.clip(bounds, 0, float(np.finfo(np.float16).max))
    short = bounds.astype(np.float16)
    return np.where(short > bounds, np.nextafter(short, np.float16(-1)), short).astype(np.float16)


def _pack(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    rows = np.ascontiguousarray(rows)
    width = rows.nbytes // len(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def _unpack(batch: pa.RecordBatch, name: str, kind: type, shape: tuple[int, ...]) -> np.ndarray:
    """The rows that :func:`_pack` stored, all of one width."""
    column = batch.column(name).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data.view(kind).reshape(len(column), *shape)


def _equal_widths(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart by how many entries they keep."""
    widths = np.array([len(v) for v in batch.column("_nearest").to_pylist()], np.int64)
    for width in np.unique(widths):
        yield batch if (widths == width).all() else batch.filter(pa.array(widths == width))
