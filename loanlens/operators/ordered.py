"""Order-dependent picks: first or latest rows, ranks and gaps within a group.

Input order is never implicit: callers pass an explicit order column (``_seq``,
the row's position in the delivered extract).  Picks of one row per group are
written as ``min``/``max`` over a struct, an ordinary aggregate that combines
map-side, so a group with millions of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.expressions import qcol
from loanlens.session import new_run_dir

#: Rows that one task sorts, about.
ROWS_PER_RANGE = 100_000


def keep_first(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """The first row of each key by ``order`` (smallest first), all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(qcol(order), *[qcol(c) for c in rest])).alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in [order, *rest]]).select(*df.columns)


def latest_rows_by_join(df: DataFrame, key: str | list[str], by: str) -> DataFrame:
    """Each group's rows with the greatest ``by``, ties kept: group maximum, then an equi-join on (key, by).

    The join hashes on both the key and ``by``, so even a hot key is spread
    over tasks by its ``by`` values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    top = df.groupBy(*keys).agg(F.max(qcol(by)).alias(by))
    return df.join(top, [*keys, by], "left_semi")


def rank_within_group(df: DataFrame, key: str, by: str, tiebreak: str, rank_col: str = "RANK",
                      gap_col: str = "GAP", seq_bucket: int = 1 << 20) -> DataFrame:
    """Rank rows within ``key`` by ``by`` descending then ``tiebreak`` ascending, with gaps.

    ``rank_col`` is 1, 2, ... in that order and ``gap_col`` is the previous
    row's ``by`` minus this row's (0 for the first row).  ``by`` must not be
    missing.

    A plain window over ``key`` would sort a hot key's rows in one task.  Here
    rows are windowed within (key, by, tiebreak range) cells, which are
    contiguous runs of the order; a small per-cell count table, ranked per key,
    supplies each cell's offset and the ``by`` value of the cell before it.
    """
    cell = [key, by, "_cell"]
    cells = df.withColumn("_cell", F.floor(qcol(tiebreak) / F.lit(seq_bucket)))
    w_local = Window.partitionBy(*cell).orderBy(qcol(tiebreak))
    local = cells.withColumn("_local", F.row_number().over(w_local))
    counts = cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    w_cells = Window.partitionBy(key).orderBy(qcol(by).desc(), F.col("_cell"))
    offsets = counts.select(
        *cell,
        F.coalesce(F.sum("_n").over(w_cells.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lag(qcol(by)).over(w_cells).alias("_prev_by"),
    )
    joined = local.join(offsets, cell)
    gap = F.when((F.col("_local") == 1) & F.col("_prev_by").isNotNull(), F.col("_prev_by") - qcol(by))
    return joined.select(
        *[qcol(c) for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("long").alias(rank_col),
        F.coalesce(gap, F.lit(0)).cast("long").alias(gap_col),
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a new folder of the shared working storage and return them as read back."""
    path = f"{new_run_dir(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def placed_in_groups(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: each row's place, from 0, when the distinct values of its group are sorted.

    Rows are laid out in ranges and stored; each range goes on counting where the
    ranges before it end, so no task sorts a whole group.
    """
    ranges = 1 + rows.count() // ROWS_PER_RANGE
    kept = stored(rows.repartitionByRange(ranges, group, value).withColumn("_range", F.spark_partition_id()), "places")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy(group, "_range").count().select(group, "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(value)) - 1 + F.col("_start")
    return kept.join(starts, [group, "_range"]).withColumn(name, place.cast("long")).drop("_range", "_start")
