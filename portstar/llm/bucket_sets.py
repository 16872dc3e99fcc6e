"""Sets of hash buckets that occur often, small enough to send to every task.

Counting 32-bit buckets instead of the things themselves costs a few bytes
each.  A bucket counts at least as often as anything in it, so whatever lies
outside the set is certainly rare.  What lies inside may be rare too; a full
count decides.  The set takes at most 64 MB: with more frequent buckets than
that distinguishes, it merely rules out less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portstar.session import scratch_path

COUNT_SCHEMA = "bucket int, n int"
#: Buckets that a task gathers before it counts them.
GATHERED = 2 << 20
#: Bits of the smallest and of the largest set, as powers of two.
SMALLEST, LARGEST = 15, 29
#: Bits for each frequent bucket, so that few others fall on a set bit.
SPARSENESS = 8
#: Bits in one value of Spark's bitmap functions.
PIECE = 1 << 15


def count_buckets(buckets: Iterable[np.ndarray], most: int) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`COUNT_SCHEMA` for arrays of 64-bit hashes; counts stop at ``most``."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        counts = np.minimum(counts, most).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int32)), pa.array(counts)], ["bucket", "n"])

    for hashes in buckets:
        held.append((hashes >> np.uint64(32)).astype(np.uint32))
        size += len(hashes)
        if size >= GATHERED:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


class BucketSet:
    """Buckets whose counts reach a minimum, as bits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def frequent(cls, counts: DataFrame, minimum: int) -> BucketSet:
        """The set of buckets whose counts in ``counts`` add up to ``minimum`` at least."""
        spark = counts.sparkSession
        path = f"{scratch_path(spark, 'frequent-buckets')}/buckets"
        totals = counts.groupBy("bucket").agg(F.sum("n").alias("n"))
        totals.where(F.col("n") >= minimum).select("bucket").write.parquet(path)
        buckets = spark.read.schema("bucket int").parquet(path)
        power = int(np.clip(np.ceil(np.log2(max(buckets.count() * SPARSENESS, 1))), SMALLEST, LARGEST))
        bit = F.pmod(F.col("bucket").cast("bigint"), F.lit(1 << power))
        pieces = (
            buckets.select(F.floor(bit / PIECE).alias("piece"), (bit % PIECE).alias("bit"))
            .groupBy("piece")
            .agg(F.bitmap_construct_agg("bit").alias("bits"))
        )
        bits = np.zeros(1 << power >> 3, np.uint8)
        for row in pieces.toLocalIterator():
            bits[row.piece * PIECE // 8 : (row.piece + 1) * PIECE // 8] = np.frombuffer(row.bits, np.uint8)
        return cls(bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each 64-bit hash falls into a bucket of the set."""
        place = (hashes >> np.uint64(32)) & np.uint64(len(self.bits) * 8 - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
