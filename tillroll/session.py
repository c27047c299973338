"""Session helpers: a tuned local session for tests and scratch folders.

Jobs that must cut lineage or stage files use :func:`scratch_dir`, which
places a fresh folder under the folder named by ``spark.checkpoint.dir``.  On
a cluster that setting must name shared storage; only a local-mode session
without the setting gets a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "tillroll", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder already set on the
    context) and made the context's checkpoint folder if it is not yet.  A
    local-mode session without one gets a new temporary folder; any other
    session must name shared storage, so a missing setting is an error
    rather than a silent machine-local fallback.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it from there.

    Used where a plan would otherwise recompute the same aggregation several
    times.  The checkpoint lives on shared storage, so losing an executor
    does not lose it, and the returned frame has no lineage back to the scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    """True when a path names the local file system."""
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    """Create a local folder and its parents when the path is local."""
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
