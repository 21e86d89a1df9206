"""Session helpers: where durable work files go, and standard session settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job outputs.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh private folder, so tests and laptops work unchanged; a
    cluster session must name a shared folder, since executors may be lost and
    every durable file has to outlive them.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running rivulet jobs")
        root = tempfile.mkdtemp(prefix="run-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = "/".join([checkpoint_root(spark), "rivulet-runs", uuid.uuid4().hex, *parts])
    local = spark.sparkContext.master.startswith("local")
    if local and (path.startswith("/") or path.startswith("file:")):
        # local runs watch and list this folder before any writer creates it;
        # on a cluster, writers create folders in the shared file system
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def local_session(app: str = "rivulet", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for large inputs: many initial shuffle partitions that adaptive
    execution coalesces to ~256 MB each, skewed partitions split at run time, and
    scan splits of 256 MB.  Broadcasts stay size-checked by the planner."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, total_cores * 4)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def apply_unset(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply settings the session does not already have (explicit choices win)."""
    for k, v in settings.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None for a path in any file system that Spark reads.

    None means that nothing is there; a failure to find out is raised.
    """
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(at):
        return None
    return "folder" if files.getFileStatus(at).isDirectory() else "file"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder of any file system that Spark reads; none if it doesn't exist."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(at)) if files.exists(at) else []


def await_queries(queries) -> None:
    """Block until all streaming queries stop; the first that fails raises, even while others run."""
    running = list(queries)
    while running:
        for q in list(running):
            if q.awaitTermination(1):
                running.remove(q)
