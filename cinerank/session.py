"""Session defaults and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package expects: UTC times, adaptive execution
# (partition coalescing and skew-join splitting at run time), Arrow for the
# few pandas-backed operators, RocksDB streaming state, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (de-duplication keys, running aggregates) in RocksDB off the
    # JVM heap, so large state does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cinerank", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, models and streaming checkpoints of the jobs live
    below it, so every executor sees them and they survive lost executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def with_small_tasks(spark: SparkSession) -> None:
    """Let tasks read fewer rows at once, unless the session says how many.

    Stored and shuffled rows are packed; grouped in memory they take up to twenty times as much.
    """
    for key, size in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"), ("spark.sql.files.maxPartitionBytes", "32m")):
        spark.conf.set(key, spark.conf.get(key, size))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local tools (JDBC URLs, os) can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


__all__ = [
    "DEFAULT_CONF", "build_session", "checkpoint_root", "ensure_checkpoint_dir",
    "scratch_path", "local_path", "with_small_tasks",
]
