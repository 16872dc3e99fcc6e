"""Session construction and the shared scratch location.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``: on a cluster that is a shared file system
every executor can reach.  The setting is read from the session; only a
local session without it (tests, a laptop) gets a private folder here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "portstar",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution stays on so that joins against small runtime results
    become broadcasts and skewed shuffle partitions are split.  The session
    time zone is UTC so that dates never shift.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate data.

    ``spark.checkpoint.dir`` wins.  A local session without it gets a fresh
    private folder, which is also registered as the checkpoint directory so
    that ``DataFrame.checkpoint()`` works.  A cluster session without it is a
    configuration error, because a machine-local folder would not be visible
    to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; its parent is ours.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder before running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="portstar-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
