"""Shared plumbing: typed stream sources, the idempotent state log, and running to completion."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens.modeling.store import file_system
from loanlens.sources.schemas import HISTORY_SCHEMAS
from loanlens.sources.tables import nan_as_null

#: Micro-batches between two snapshots of a log.
SNAPSHOT_EVERY = 20


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a history table (a Parquet file or a folder of files) as a stream with its declared schema.

    A file stream watches a folder: a table stored as one file is watched
    through its parent folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(HISTORY_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return nan_as_null(reader.parquet(path))
    return nan_as_null(reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString()))


def log_batches(log_path: str, keep: Callable[[DataFrame], DataFrame] | None = None,
                combine: Callable[[DataFrame], DataFrame] | None = None, every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function writing what ``keep`` leaves of each micro-batch to its own folder, replay-safe.

    With ``combine``, which reduces a log to the rows that still count, every
    ``every``-th batch is followed by a snapshot of the log up to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (keep(batch) if keep else batch).write.mode("overwrite").parquet(f"{log_path}/_batch={batch_id}")
        if combine and batch_id % every == every - 1:
            combine(read_log(batch.sparkSession, log_path, batch_id - 1, batch_id)).write.mode("overwrite").parquet(
                f"{log_path}/_snapshot={batch_id}")

    return write


def start_logged(updates: DataFrame, checkpoint: str, log_path: str, output_mode: str = "update",
                 keep: Callable[[DataFrame], DataFrame] | None = None,
                 combine: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a stream whose changed state rows go to the batch log; processes what is available, then stops."""
    return (updates.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(log_batches(log_path, keep, combine)).trigger(availableNow=True).start())


def run(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_log(spark: SparkSession, log_path: str, last_snapshot: int | None = None, last_batch: int | None = None) -> DataFrame:
    """The logged state rows that may still count, with ``_batch`` (their micro-batch id) as a column.

    These are the newest finished snapshot and the batches after it, so reading costs
    the same however old the stream is.  Older folders are never read again; they
    stay until whoever owns the storage removes them.  ``last_snapshot`` and
    ``last_batch`` leave later ones aside.
    """
    files, root = file_system(spark, log_path)
    names = [s.getPath().getName() for s in files.listStatus(root)]
    found = {kind: sorted(int(n.split("=")[1]) for n in names if n.startswith(f"_{kind}=")) for kind in ("batch", "snapshot")}
    finished = [n for n in found["snapshot"] if (last_snapshot is None or n <= last_snapshot)
                and files.exists(file_system(spark, f"{log_path}/_snapshot={n}/_SUCCESS")[1])]
    newest = finished[-1] if finished else -1
    later = [n for n in found["batch"] if n > newest and (last_batch is None or n <= last_batch)]
    parts = [spark.read.parquet(f"{log_path}/_snapshot={newest}")] if finished else []
    if later:
        parts.append(spark.read.option("basePath", log_path).parquet(*(f"{log_path}/_batch={n}" for n in later)))
    return reduce(DataFrame.unionByName, parts)


def newest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Keep only the rows each key logged in its newest micro-batch."""
    newest = log.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    return log.join(newest, [*keys, "_batch"], "left_semi")
