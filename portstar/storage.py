"""Datasets and tables on a shared file system.

A :class:`Warehouse` is a folder holding one sub-folder per dataset.  Three
write disciplines cover every job:

* **replace** -- a full rewrite goes to a new version folder; readers resolve
  the newest version whose write finished (Spark's job commit leaves a
  ``_SUCCESS`` marker).  A job that stops part-way leaves an unfinished
  version that no reader sees, so a finished dataset is never replaced by a
  partial one.
* **append** -- new files are added to the dataset's ``data`` folder and
  existing files are never touched.
* **replace partitions** -- dynamic partition overwrite swaps only the
  partitions present in the new rows.

Old versions are left in place; removing them is a retention decision for
the operator of the warehouse.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
APPEND_FOLDER = "data"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it is absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished, in name order.

    One request to the file system answers for all of them.
    """
    fs, hpath = _hadoop_path(spark, f"{pattern}/{SUCCESS_MARKER}")
    found = fs.globStatus(hpath)
    return sorted(str(status.getPath().getParent().toString()) for status in found or [])


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Without this every task writes one file per partition value it holds,
    which on a large cluster means tasks times partitions small files.  The
    rebalance hint lets adaptive execution gather each partition value's
    rows and split a large value into advisory-sized pieces, so files stay
    few and no single task receives a whole large partition.
    """
    return df.hint("rebalance", *partition_by)


def _new_version() -> str:
    # Zero-padded milliseconds sort in time order; the suffix keeps two
    # writers in the same millisecond apart.
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Warehouse:
    """A folder of datasets with replace, append and partition writes."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # -- versioned datasets -------------------------------------------------
    def current_version(self, name: str) -> str | None:
        """Path of the newest finished version of ``name``, or None."""
        base = self.path(name)
        for child in reversed(list_children(self.spark, base)):
            if child.startswith("v") and path_exists(
                self.spark, f"{base}/{child}/{SUCCESS_MARKER}"
            ):
                return f"{base}/{child}"
        return None

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        schema: StructType | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back."""
        self.write_version(name, df, partition_by, gathered)
        return self.read(name, schema=schema)

    def new_version(self, name: str) -> str:
        """Path for the next version of ``name``."""
        return f"{self.path(name)}/{_new_version()}"

    def write_version(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, gathered: bool = False
    ) -> None:
        """Write ``df`` as the new version of ``name``.

        ``gathered`` rows already lie together by ``partition_by`` and are written where they are.
        """
        target = self.new_version(name)
        if partition_by and not gathered:
            df = rebalanced(df, partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

    def location(self, name: str) -> str | None:
        """Where ``name`` lives: its newest finished version, else its append folder."""
        version = self.current_version(name)
        if version is not None:
            return version
        appended = f"{self.path(name)}/{APPEND_FOLDER}"
        return appended if path_exists(self.spark, appended) else None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current contents of ``name``; fails when it does not exist."""
        location = self.location(name)
        if location is None:
            raise FileNotFoundError(f"no finished dataset {name!r} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite only the partitions of ``name`` that occur in ``df``.

        The rows are written into the current version with dynamic partition
        overwrite, so every other partition keeps its files.
        """
        location = self.current_version(name)
        if location is None:
            self.replace(name, df, partition_by=partition_by)
            return
        (
            rebalanced(df, partition_by).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(location)
        )

    # -- appendable tables --------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows as new files where ``name`` lives; existing files stay."""
        location = self.location(name) or f"{self.path(name)}/{APPEND_FOLDER}"
        df.write.mode("append").parquet(location)

    def create_empty(self, name: str, schema: StructType) -> bool:
        """Create an appendable table with no rows unless it already exists."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("append").parquet(f"{self.path(name)}/{APPEND_FOLDER}")
        return True
