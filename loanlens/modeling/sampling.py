"""Repeatable row selection: holdout split, class balancing and hard-example mining.

Membership is decided by a hash of (seed, purpose, key), never by ``rand()``,
so a rerun (or a retried task) keeps exactly the same rows whatever the
partitioning.  Only class counts and a mean error reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.hashing import unit_hash


def holdout_split(df: DataFrame, seed: int, key: str = "SK_ID_CURR", fraction: float = 0.2,
                  purpose: str = "holdout", name: str = "SPLIT") -> DataFrame:
    """Add ``name`` = holdout for keys whose hash falls in the lowest ``fraction``, else fit."""
    u = unit_hash(seed, purpose, key)
    return df.withColumn(name, F.when(u < F.lit(fraction), F.lit("holdout")).otherwise(F.lit("fit")))


def label_one_hot(df: DataFrame, label: str = "TARGET", classes: int = 2, name: str = "LABEL_VECTOR") -> DataFrame:
    """Add an indicator array: element i is 1.0 when the label equals i."""
    return df.withColumn(name, F.array(*[(F.col(label) == i).cast("double") for i in range(classes)]))


def class_counts(df: DataFrame, label: str = "TARGET") -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def undersample(df: DataFrame, seed: int, label: str = "TARGET", key: str = "SK_ID_CURR",
                purpose: str = "undersample", counts: tuple[int, int] | None = None) -> DataFrame:
    """Every positive, plus each negative with probability min(1, P / N) fixed by seed and key."""
    p, n = counts if counts is not None else class_counts(df, label)
    rate = 1.0 if n == 0 else min(1.0, p / n)
    keep_negative = (F.col(label) == 0) & (unit_hash(seed, purpose, key) < F.lit(rate))
    return df.where((F.col(label) == 1) | keep_negative)


def hard_examples(scored: DataFrame, prob: str = "PROBABILITY", label: str = "TARGET",
                  factor: float = 1.5) -> DataFrame:
    """Rows whose absolute error exceeds ``factor`` times the mean error, of either class, each once."""
    with_error = scored.withColumn("ERROR", F.abs(F.col(prob) - F.col(label).cast("double")))
    mean = with_error.agg(F.avg("ERROR")).first()[0]
    if mean is None:
        return with_error.limit(0)
    return with_error.where(F.col("ERROR") > F.lit(factor * mean))


def replay_union(sample: DataFrame, hard: DataFrame) -> DataFrame:
    """Append last round's hard rows to a new sample; duplicates are kept on purpose."""
    return sample.unionByName(hard)
