"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: dict[int, str] = {}


def build_session(app_name: str = "loanlens", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    The master and the number of shuffle partitions are those the job was
    submitted with, or what ``extra`` sets.  Adaptive query execution coalesces small shuffle partitions and splits skewed
    ones at run time; the UI is off because batch jobs have no use for it.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, models and streaming checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only a local-mode session without that
    setting gets a private temporary folder; on a cluster the setting is
    required, because executors must all see the same storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        key = id(sc)
        if key not in _LOCAL_WORK_ROOT:
            _LOCAL_WORK_ROOT[key] = tempfile.mkdtemp(prefix="loanlens-")
        root = _LOCAL_WORK_ROOT[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared work root for one run of a job."""
    path = f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
