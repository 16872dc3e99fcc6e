"""Tables that grow by one part for each dated run, and can take a run back.

Every run writes a part of its own, so loading never touches earlier rows, a
stopped run leaves nothing visible, and repeating a finished run does nothing.
A withdrawal writes the rows that take the place of a run's part.  Readers
ignore a withdrawn part from the moment those rows are complete, so they see the
table either before or after the withdrawal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..storage import Warehouse, finished_folders

RUN_DATE = "delivery_date"


@dataclass
class DatedTable:
    """Parts of one table, by the date of the run that added them."""

    warehouse: Warehouse
    name: str
    columns: StructType

    @property
    def schema(self) -> StructType:
        return StructType([*self.columns.fields, StructField(RUN_DATE, DateType())])

    def _part(self, kind: str, day: dt.date | str) -> str:
        return f"{self.name}/{kind}/{day}"

    def _finished(self, kind: str) -> dict[str, str]:
        """Folder of every finished part, by date."""
        paths = finished_folders(self.warehouse.spark, self.warehouse.path(self._part(kind, "*/v*")))
        return {path.split("/")[-2]: path for path in paths}

    def has(self, day: dt.date) -> bool:
        """Whether the run of ``day`` has finished, withdrawn or not."""
        return self.warehouse.current_version(self._part("runs", day)) is not None

    def withdrawn(self) -> list[dt.date]:
        return [dt.date.fromisoformat(day) for day in self._finished("withdrawn")]

    def add(self, day: dt.date, rows: Callable[[], DataFrame]) -> None:
        """Write the rows of the run of ``day`` unless that run has finished."""
        if not self.has(day):
            part = rows().withColumn(RUN_DATE, F.lit(day)).select(*self.schema.fieldNames())
            self.warehouse.write_version(self._part("runs", day), part)

    def withdraw(self, day: dt.date, replacements: Callable[[], DataFrame]) -> None:
        """Take back the run of ``day``; ``replacements`` carry the dates of the runs that supply them."""
        if self.has(day) and day not in self.withdrawn():
            part = replacements().select(*self.schema.fieldNames())
            self.warehouse.write_version(self._part("withdrawn", day), part)

    def read(self, day: dt.date | None = None) -> DataFrame:
        """The current rows with their ``delivery_date``; with ``day``, those of that run only."""
        replaced = self._finished("withdrawn")
        runs = {d: path for d, path in self._finished("runs").items() if d not in replaced}
        if day is not None:
            runs = {d: path for d, path in runs.items() if d == str(day)}
        paths = [*runs.values(), *replaced.values()]
        spark = self.warehouse.spark
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        if replaced:
            # A run that had supplied replacements may have been withdrawn itself.
            rows = rows.where(~F.col(RUN_DATE).isin([dt.date.fromisoformat(d) for d in replaced]))
        return rows if day is None else rows.where(F.col(RUN_DATE) == F.lit(day))
