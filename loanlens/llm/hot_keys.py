"""Look-ups in large tables for rows that often share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys used by at least one in so many rows are looked up in a broadcast table, which so has at most that many rows.
HOT_SHARE = 10_000


def joined_with_table(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join ``table``, which has each key once and in ``uses`` how many of ``rows`` have it.

    Rows with a hot key never meet in one task: such keys are few by definition and
    are broadcast.  All other rows are shuffled; none of their keys is frequent.
    Both inputs are read twice: pass written tables.  ``uses`` is not in the result.
    """
    least = table.agg(F.sum("uses")).first()[0] or 0
    hot = F.broadcast(table.where((F.col("uses") > 0) & (F.col("uses") * HOT_SHARE >= least)).drop("uses"))
    rare = rows.join(hot, keys, "left_anti").join(table.where(F.col("uses") * HOT_SHARE < least).drop("uses"), keys, "left")
    return rows.join(hot, keys).unionByName(rare)
