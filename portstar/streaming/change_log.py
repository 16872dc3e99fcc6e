"""Keyed state of a stream, kept as appended changes.

Every batch writes the rows it adds or changes as a part of its own and leaves
earlier parts alone, so a small batch costs a small write.  Readers resolve the
changes.  Now and then the resolved rows are written as one part that stands
for all batches so far, which keeps reading cheap.

A batch reads the parts before its own only.  Handing it over again therefore
gives the same rows, and a finished part is not written twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..storage import finished_folders

#: Batches after which the changes are resolved into one part.
RESOLVED_EVERY = 20


@dataclass
class ChangeLog:
    root: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def _parts(self, spark: SparkSession) -> dict[tuple[str, int], str]:
        """Finished parts by kind (``batch`` or ``upto``) and batch."""
        parts = {}
        for path in finished_folders(spark, f"{self.root}/*-*-*"):
            kind, number, _ = path.rsplit("/", 1)[1].split("-")
            parts[kind, int(number)] = path
        return parts

    def changes(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Unresolved changes of all batches, or of those before batch ``before``."""
        parts = {k: path for k, path in self._parts(spark).items() if before is None or k[1] < before}
        start = max((number for kind, number in parts if kind == "upto"), default=-1)
        paths = [path for (kind, n), path in parts.items() if n > start or (kind == "upto" and n == start)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.resolve(self.changes(spark))

    def add(self, batch_id: int, rows: Callable[[DataFrame], DataFrame], spark: SparkSession) -> None:
        """Write what ``rows`` makes of the changes before this batch, once."""
        parts = self._parts(spark)
        if ("batch", batch_id) not in parts:
            changed = rows(self.changes(spark, before=batch_id)).select(*self.schema.fieldNames())
            changed.write.parquet(self._new_part("batch", batch_id))
        if batch_id % RESOLVED_EVERY == RESOLVED_EVERY - 1 and ("upto", batch_id) not in parts:
            resolved = self.resolve(self.changes(spark, before=batch_id + 1))
            resolved.write.parquet(self._new_part("upto", batch_id))

    def _new_part(self, kind: str, batch_id: int) -> str:
        """A fresh folder, so that what a stopped run left unfinished stays apart."""
        return f"{self.root}/{kind}-{batch_id}-{uuid.uuid4().hex[:8]}"
