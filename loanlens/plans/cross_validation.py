"""Scores of training applicants by trees that were not fitted on them."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.hashing import unit_hash
from loanlens.modeling.evaluation import roc_auc
from loanlens.modeling.models import class_probability, train_boosted_trees
from loanlens.plans.scoring import PreparedMatrices, training_rows

FOLDS = 5


def with_fold(rows: DataFrame, seed: int, folds: int = FOLDS, key: str = "SK_ID_CURR") -> DataFrame:
    """Add FOLD, 1 to ``folds``, which depends on the seed and the key alone."""
    return rows.withColumn("FOLD", (F.floor(unit_hash(seed, "fold", key) * folds) + 1).cast("long"))


def out_of_fold_scores(spark: SparkSession, m: PreparedMatrices, run_dir: str, seed: int, folds: int = FOLDS,
                       rounds: int = 100) -> DataFrame:
    """(SK_ID_CURR, FOLD, TARGET, SCORE): each fold scored by trees fitted on all others.

    The folds are fitted at the same time, as a round of boosting leaves most of a cluster idle.
    Scores and the AUC of each fold are written to ``run_dir``.
    """
    with_fold(m.train, seed, folds).write.parquet(f"{run_dir}/folds")
    rows = training_rows(m.preparation, spark.read.parquet(f"{run_dir}/folds"))

    def score(fold: int) -> str:
        path = f"{run_dir}/scores/out-of-fold/{fold}"
        model = train_boosted_trees(rows.where(F.col("FOLD") != fold), seed, rounds)
        scored = class_probability(model, rows.where(F.col("FOLD") == fold), ["SK_ID_CURR", "FOLD", "TARGET"])
        scored.select("SK_ID_CURR", "FOLD", "TARGET", F.col("PROBABILITY").alias("SCORE")).write.parquet(path)
        return path

    filled = [r["FOLD"] for r in rows.select("FOLD").distinct().collect()]
    with ThreadPool(folds) as pool:
        paths = pool.map(inheritable_thread_target(spark)(score), sorted(filled))
    scores = spark.read.parquet(*paths)
    roc_auc(scores, "SCORE", "TARGET", by=["FOLD"]).coalesce(1).write.parquet(f"{run_dir}/metrics/out-of-fold")
    return scores
