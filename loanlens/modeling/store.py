"""Timestamped model folders on shared storage, and finding the newest one."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession


SAVED_MARK = "_SAVED"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def timestamped_path(root: str, prefix: str) -> str:
    """``root/prefix-YYYYmmddTHHMMSSffffff``: names sort in save order."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/{prefix}-{stamp}"


def mark_saved(spark: SparkSession, path: str) -> None:
    """Mark a folder as completely saved; folders without the mark are never read."""
    fs, p = file_system(spark, f"{path}/{SAVED_MARK}")
    fs.create(p, True).close()


def list_saved(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Completely saved folders under ``root`` whose names start with ``prefix-``, oldest first."""
    fs, p = file_system(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    found = [f"{root.rstrip('/')}/{n}" for n in sorted(n for n in names if n.startswith(prefix + "-"))]
    return [path for path in found if fs.exists(file_system(spark, f"{path}/{SAVED_MARK}")[1])]


def latest_saved(spark: SparkSession, root: str, prefix: str) -> str:
    """The newest saved folder; fails when there is none (never falls back to fresh weights)."""
    saved = list_saved(spark, root, prefix)
    if not saved:
        raise FileNotFoundError(f"no saved {prefix} model under {root}")
    return saved[-1]
