"""Balanced training rounds for the network classifier.

Each round trains on every positive, a fresh hash-sampled share of negatives
(rate min(1, P/N), seeded by the round) and last round's hard rows; it
continues from the previous round's weights, mines new hard rows (absolute
error above 1.5 times the round's mean) and records train and holdout AUC.
Hard-row keys are written to shared storage after every round, which keeps
the lineage of the next round short and lets a stopped run resume.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling.evaluation import roc_auc, stop_round
from loanlens.modeling.models import class_probability, train_network
from loanlens.modeling.network import Network
from loanlens.modeling.sampling import class_counts, hard_examples, undersample

HISTORY_SCHEMA = "ROUND long, TRAIN_AUC double, HOLDOUT_AUC double, SAMPLE_ROWS long, HARD_ROWS long"


@dataclass
class RoundsResult:
    model: Network
    history: list[tuple] = field(default_factory=list)
    hard_path: str | None = None


def run_balanced_rounds(spark: SparkSession, fit_rows: DataFrame, holdout_rows: DataFrame, seed: int, start: Network,
                        work_dir: str, max_rounds: int = 100, passes: int = 10, patience: int = 4,
                        key: str = "SK_ID_CURR", label: str = "TARGET", prior_history: list[tuple] | None = None,
                        hard_path: str | None = None) -> RoundsResult:
    """Train until the early-stopping rule fires or ``max_rounds`` rounds have run.

    ``fit_rows`` and ``holdout_rows`` are training rows with ``key`` and ``label``.
    Each round goes through its sample ``passes`` times.  With ``prior_history``
    (and the network and hard rows of its last round) training resumes with the
    next round number, and rounds without progress are counted anew.
    """
    history = list(prior_history or [])
    metrics = [h[2] for h in history]
    counts = class_counts(fit_rows, label)
    hard_keys = spark.read.parquet(hard_path) if hard_path else None
    model = start
    first = history[-1][0] + 1 if history else 0
    for r in range(first, first + max_rounds):
        sample = undersample(fit_rows, seed, label, key, purpose=f"round-{r}", counts=counts)
        rows = sample if hard_keys is None else sample.unionByName(fit_rows.join(hard_keys, key, "left_semi"))
        model = train_network(rows, model, seed + r, passes, key)
        scored_path = f"{work_dir}/scored/round={r}"
        (class_probability(model, rows, [key, label]).withColumn("_part", F.lit("train"))
         .unionByName(class_probability(model, holdout_rows, [key, label]).withColumn("_part", F.lit("holdout")))
         .write.mode("overwrite").parquet(scored_path))
        both = spark.read.parquet(scored_path)
        scored = both.where(F.col("_part") == "train")
        hard_path = f"{work_dir}/hard/round={r}"
        hard_examples(scored, "PROBABILITY", label).select(key).distinct().write.mode("overwrite").parquet(hard_path)
        hard_keys = spark.read.parquet(hard_path)
        hard_count = hard_keys.count()
        aucs = {a["_part"]: a for a in roc_auc(both, "PROBABILITY", label, by=["_part"]).collect()}
        train_auc = aucs["train"]["AUC"] if "train" in aucs else None
        holdout_auc = aucs["holdout"]["AUC"] if "holdout" in aucs else None
        sample_rows = (aucs["train"]["N_POS"] + aucs["train"]["N_NEG"]) if "train" in aucs else 0
        history.append((r, train_auc, holdout_auc, sample_rows, hard_count))
        metrics.append(holdout_auc if holdout_auc is not None else 0.0)
        if stop_round(metrics, patience, max(2, len(prior_history or []))) is not None:
            break
    return RoundsResult(model, history, hard_path)


def history_frame(spark: SparkSession, history: list[tuple]) -> DataFrame:
    return spark.createDataFrame(history, HISTORY_SCHEMA)
