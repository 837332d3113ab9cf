"""Keyed joins.

Every join here is a single-key equi-join.  None is a cross join, and none
broadcasts a side whose size grows with the data: Spark's adaptive execution
picks broadcast or sort-merge at run time from measured sizes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import qcol


def left_enrich(base: DataFrame, other: DataFrame, key: str | list[str],
                suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join that adds ``other``'s columns; clashing names get suffixes.

    Unmatched base rows get NULL features.  ``other`` must hold one row per key,
    so the base row count never changes.
    """
    keys = [key] if isinstance(key, str) else list(key)
    clash = (set(base.columns) & set(other.columns)) - set(keys)
    left = base.withColumnsRenamed({c: c + suffixes[0] for c in clash}) if clash else base
    right = other.withColumnsRenamed({c: c + suffixes[1] for c in clash}) if clash else other
    return left.join(right, keys, "left")


def attach_scores(ids: DataFrame, key: str, scores: Mapping[str, DataFrame], score_col: str) -> DataFrame:
    """Pair every id with one score from each table, by key; a missing score fails the job.

    Extra score rows are ignored.  Each score table must hold one row per key.
    """
    out = ids.select(key)
    for name, table in scores.items():
        out = out.join(table.select(key, qcol(score_col).alias(name)), key, "left")
        out = out.withColumn(
            name,
            F.when(qcol(name).isNull(),
                   F.raise_error(F.concat(F.lit(f"missing {name} score for {key} "),
                                          qcol(key).cast("string"))))
            .otherwise(qcol(name)),
        )
    return out
