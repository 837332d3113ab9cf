"""Default scoring from the applicant feature table to a blended submission.

Every stage writes its output to the run's folder on shared storage (the
folder named by ``spark.checkpoint.dir``) and the next stage reads it back:
feature tables, fitted preparation, model-ready matrices, models, holdout AUCs,
round history and scores.  A lost executor therefore costs at most one stage,
and lineage never grows across stages.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling.evaluation import roc_auc_value
from loanlens.modeling.models import NETWORK_HIDDEN, as_training_rows, class_probability, train_boosted_trees
from loanlens.modeling.network import Network
from loanlens.modeling.rounds import history_frame, run_balanced_rounds
from loanlens.modeling.sampling import holdout_split
from loanlens.modeling.store import latest_saved, mark_saved, timestamped_path
from loanlens.operators.relational import attach_scores
from loanlens.plans.applicant import applicant_feature_table, scored_applicants, stacked_applications
from loanlens.plans.preparation import FittedPreparation, fit_preparation, long_matrix
from loanlens.sources.tables import Tables

# Weights of the final blend: network, then trees.
BLEND_WEIGHTS = (0.2, 0.8)
#: Folders of stored scoring runs are named by this and the time, see ``timestamped_path``.
RUN_PREFIX = "scoring-run"


@dataclass
class PreparedMatrices:
    """Model-ready rows (SK_ID_CURR, SPLIT, TARGET, features, places) and how they were made."""

    train: DataFrame
    test: DataFrame
    preparation: FittedPreparation
    path: str

    def long(self) -> DataFrame:
        return long_matrix(self.train.unionByName(self.test), self.preparation, ["SK_ID_CURR", "SPLIT", "TARGET"])


def write_feature_tables(spark: SparkSession, t: Tables, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the applicant feature table once (partitioned by split) and read train and test back."""
    applicant_feature_table(t).write.mode("overwrite").partitionBy("SPLIT").parquet(f"{run_dir}/features")
    return read_feature_tables(spark, run_dir)


def read_feature_tables(spark: SparkSession, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """The train and test feature tables a run wrote (test without TARGET)."""
    stored = spark.read.parquet(f"{run_dir}/features")
    train = stored.where(F.col("SPLIT") == "train").drop("SPLIT")
    test = stored.where(F.col("SPLIT") == "test").drop("SPLIT", "TARGET")
    return train, test


def prepare_matrices(spark: SparkSession, train: DataFrame, test: DataFrame, run_dir: str,
                     approximate: bool = False) -> PreparedMatrices:
    """Fit the preparation on ``train``, store it, and write keyed train and test matrices."""
    prep = fit_preparation(train, test, approximate)
    prep.save(spark, f"{run_dir}/preparation")
    prep = FittedPreparation.load(spark, f"{run_dir}/preparation")
    stacked = stacked_applications(train, test)
    matrix = prep.transform(stacked, ("SK_ID_CURR", "SPLIT", "TARGET"))
    matrix.write.mode("overwrite").partitionBy("SPLIT").parquet(f"{run_dir}/matrix")
    stored = spark.read.parquet(f"{run_dir}/matrix").select("SK_ID_CURR", "SPLIT", "TARGET", "features", "places", "split_places")
    return PreparedMatrices(stored.where(F.col("SPLIT") == "train"), stored.where(F.col("SPLIT") == "test"),
                            prep, f"{run_dir}/matrix")


def model_ready_matrices(spark: SparkSession, t: Tables, run_dir: str) -> PreparedMatrices:
    train, test = write_feature_tables(spark, t, run_dir)
    return prepare_matrices(spark, train, test, run_dir)


def training_rows(prep: FittedPreparation, df: DataFrame) -> DataFrame:
    return as_training_rows(df, len(prep.plain), tuple(prep.common.values()))


def new_network(prep: FittedPreparation, hidden: tuple[int, ...], seed: int) -> Network:
    return Network.new(len(prep.plain), tuple(prep.groups.values()), hidden, seed)


def split_rows(m: PreparedMatrices, seed: int) -> tuple[DataFrame, DataFrame]:
    rows = training_rows(m.preparation, holdout_split(m.train, seed, name="PART"))
    return rows.where(F.col("PART") == "fit"), rows.where(F.col("PART") == "holdout")


def _record_auc(spark: SparkSession, path: str, model_name: str, auc: float | None) -> None:
    spark.createDataFrame([(model_name, auc)], "MODEL string, HOLDOUT_AUC double").coalesce(1) \
        .write.mode("overwrite").parquet(path)


def _write_scores(scores: DataFrame, path: str) -> DataFrame:
    scores.write.mode("overwrite").parquet(path)
    return scores.sparkSession.read.parquet(path)


def boosted_tree_scoring(spark: SparkSession, m: PreparedMatrices, run_dir: str, seed: int,
                         rounds: int = 100) -> DataFrame:
    """Fit trees on the fit rows, record holdout AUC, save the model, and score every test applicant."""
    fit, hold = split_rows(m, seed)
    model = train_boosted_trees(fit, seed, rounds)
    saved = timestamped_path(f"{run_dir}/models", "trees")
    model.save(f"{saved}/model")
    mark_saved(spark, saved)
    held = _write_scores(class_probability(model, hold, ["SK_ID_CURR", "TARGET"]), f"{run_dir}/scores/trees-holdout")
    auc = roc_auc_value(held, "PROBABILITY", "TARGET")
    _record_auc(spark, f"{run_dir}/metrics/trees", "trees", auc)
    scores = class_probability(model, training_rows(m.preparation, m.test), ["SK_ID_CURR"])
    return _write_scores(scores.select("SK_ID_CURR", F.col("PROBABILITY").alias("TARGET")), f"{run_dir}/scores/trees")


def _save_network(spark: SparkSession, m: PreparedMatrices, result, models_root: str) -> str:
    """Save model, preparation, history, hard rows and the scores it gives, in one timestamped folder."""
    path = timestamped_path(models_root, "network")
    result.model.save(spark, f"{path}/model")
    m.preparation.save(spark, f"{path}/preparation")
    history_frame(spark, result.history).coalesce(1).write.parquet(f"{path}/history")
    if result.hard_path:
        spark.read.parquet(result.hard_path).write.parquet(f"{path}/hard")
    scores = class_probability(result.model, training_rows(m.preparation, m.test), ["SK_ID_CURR"])
    scores.select("SK_ID_CURR", F.col("PROBABILITY").alias("TARGET")).write.parquet(f"{path}/scores")
    mark_saved(spark, path)
    return path


def balanced_network_scoring(spark: SparkSession, m: PreparedMatrices, run_dir: str, seed: int,
                             hidden: tuple[int, ...] = NETWORK_HIDDEN, max_rounds: int = 100,
                             passes: int = 10) -> DataFrame:
    """Balanced rounds with hard-row replay and early stopping; save the model; score every test applicant."""
    fit, hold = split_rows(m, seed)
    result = run_balanced_rounds(spark, fit, hold, seed, new_network(m.preparation, hidden, seed), f"{run_dir}/rounds",
                                 max_rounds, passes)
    history_frame(spark, result.history).coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/history/network")
    _record_auc(spark, f"{run_dir}/metrics/network", "network", result.history[-1][2])
    saved = _save_network(spark, m, result, f"{run_dir}/models")
    return _write_scores(spark.read.parquet(f"{saved}/scores"), f"{run_dir}/scores/network")


def both_models_scoring(spark: SparkSession, m: PreparedMatrices, run_dir: str, seed: int,
                        hidden: tuple[int, ...] = NETWORK_HIDDEN, tree_rounds: int = 100,
                        max_rounds: int = 100, passes: int = 10) -> tuple[DataFrame, DataFrame]:
    """The test scores of network and trees, which are fitted at the same time.

    Neither needs the other.  The trees take many short jobs and the network a few long tasks, so
    each alone leaves most of a cluster idle.
    """
    with ThreadPool(1) as pool:
        trees = pool.apply_async(inheritable_thread_target(spark)(boosted_tree_scoring), (spark, m, run_dir, seed, tree_rounds))
        network = balanced_network_scoring(spark, m, run_dir, seed, hidden, max_rounds, passes)
        return network, trees.get()


def blend(test_ids: DataFrame, network: DataFrame, trees: DataFrame,
          weights: tuple[float, float] = BLEND_WEIGHTS) -> DataFrame:
    """TARGET = w_net * network + w_trees * trees per test applicant, paired by key; a missing score fails."""
    paired = attach_scores(test_ids, "SK_ID_CURR", {"NET": network, "TREES": trees}, "TARGET")
    return paired.select("SK_ID_CURR", (F.lit(weights[0]) * F.col("NET") + F.lit(weights[1]) * F.col("TREES"))
                         .alias("TARGET"))


def blended_submission(spark: SparkSession, test_ids: DataFrame, network: DataFrame, trees: DataFrame,
                       out_path: str) -> DataFrame:
    """Write the two-column submission as a headed CSV folder and return it as read back."""
    blend(test_ids, network, trees).write.mode("overwrite").option("header", True).csv(out_path)
    return spark.read.schema("SK_ID_CURR long, TARGET double").option("header", True).csv(out_path)


def applicant_default_scoring(spark: SparkSession, t: Tables, run_dir: str, seed: int = 7,
                              hidden: tuple[int, ...] = NETWORK_HIDDEN, tree_rounds: int = 100,
                              max_rounds: int = 100, passes: int = 10) -> DataFrame:
    """Raw tables to the blended default probability of every test applicant, on one seed."""
    m = model_ready_matrices(spark, t, run_dir)
    network, trees = both_models_scoring(spark, m, run_dir, seed, hidden, tree_rounds, max_rounds, passes)
    test_ids = t.application_test.select("SK_ID_CURR")
    submission = blended_submission(spark, test_ids, network, trees, f"{run_dir}/submission")
    mark_saved(spark, run_dir)
    return submission


def saved_model_scoring(spark: SparkSession, t: Tables, runs_root: str, out_dir: str,
                        weights: tuple[float, float] = BLEND_WEIGHTS) -> DataFrame:
    """Score the test applicants of ``t`` with the newest complete run under ``runs_root``, fitting nothing.

    Preparation and both models are those the run stored, so a batch may be
    scored whole or in parts.  Fails when there is no complete run.
    """
    run = latest_saved(spark, runs_root, RUN_PREFIX)
    prep = FittedPreparation.load(spark, f"{run}/preparation")
    trees = GBTClassificationModel.load(f"{latest_saved(spark, f'{run}/models', 'trees')}/model")
    network = Network.load(spark, f"{latest_saved(spark, f'{run}/models', 'network')}/model")
    batch = scored_applicants(t)
    rows, inputs = training_rows(prep, prep.transform(batch, ("SK_ID_CURR",))), ["SK_ID_CURR", "features", "places"]
    scored = class_probability(trees, rows, inputs).select(*inputs, F.col("PROBABILITY").alias("TREES"))
    scored = class_probability(network, scored, ["SK_ID_CURR", "TREES"])
    blended = F.lit(weights[0]) * F.col("PROBABILITY") + F.lit(weights[1]) * F.col("TREES")
    return _write_scores(scored.select("SK_ID_CURR", blended.alias("TARGET")), f"{out_dir}/scores")


def resume_network(spark: SparkSession, feature_train: DataFrame, feature_test: DataFrame, models_root: str,
                   run_dir: str, seed: int, mode: str = "score", max_rounds: int = 100,
                   passes: int = 10) -> DataFrame:
    """Load the newest saved network; score only, or continue its balanced rounds and save again.

    Scoring reapplies the stored preparation to the given feature tables, so a
    score-only run reproduces the scores the model gave when it was saved.
    """
    saved = latest_saved(spark, models_root, "network")
    prep = FittedPreparation.load(spark, f"{saved}/preparation")
    model = Network.load(spark, f"{saved}/model")
    stacked = stacked_applications(feature_train, feature_test)
    matrix = prep.transform(stacked, ("SK_ID_CURR", "SPLIT", "TARGET"))
    test_rows = matrix.where(F.col("SPLIT") == "test")
    if mode == "score":
        scores = class_probability(model, test_rows, ["SK_ID_CURR"])
        return scores.select("SK_ID_CURR", F.col("PROBABILITY").alias("TARGET"))
    if mode != "continue":
        raise ValueError("mode must be 'score' or 'continue'")
    m = PreparedMatrices(matrix.where(F.col("SPLIT") == "train"), matrix.where(F.col("SPLIT") == "test"), prep,
                         saved)
    fit, hold = split_rows(m, seed)
    history = [tuple(r) for r in spark.read.parquet(f"{saved}/history").orderBy("ROUND").collect()]
    result = run_balanced_rounds(spark, fit, hold, seed, model, f"{run_dir}/rounds", max_rounds, passes,
                                 prior_history=history, hard_path=f"{saved}/hard")
    new_saved = _save_network(spark, m, result, models_root)
    return spark.read.parquet(f"{new_saved}/scores")
