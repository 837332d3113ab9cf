"""Reviews of the fitted models on the holdout: what they rest on, and how far to trust their scores."""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.modeling.evaluation import SCORES_PER_RANGE, roc_auc, row_standings
from loanlens.modeling.models import class_probability
from loanlens.modeling.network import Network
from loanlens.modeling.store import latest_saved
from loanlens.operators.statistics import melt
from loanlens.plans.applicant import enrich_stages, history_feature_tables, stacked_applications
from loanlens.plans.scoring import BLEND_WEIGHTS, PreparedMatrices, split_rows
from loanlens.sources.tables import Tables


def saved_trees(spark: SparkSession, run_dir: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(f"{latest_saved(spark, f'{run_dir}/models', 'trees')}/model")


def column_stages(t: Tables) -> dict[str, str]:
    """The stage of the feature build that adds each column of the applicant table."""
    stages: dict[str, str] = {}
    for stage, table in enrich_stages(stacked_applications(t.application_train, t.application_test),
                                      history_feature_tables(t)).items():
        for c in table.columns:  # a clash renames the earlier column to <name>_x
            stages.setdefault(c, stages.get(c.removesuffix("_x"), stage))
    return stages


def feature_importance(spark: SparkSession, t: Tables, m: PreparedMatrices, run_dir: str) -> DataFrame:
    """Each feature's share of what the trees gained by splitting, and its rank; one row per matrix column."""
    gains = saved_trees(spark, run_dir).featureImportances
    split_on = [(int(i), float(g)) for i, g in zip(gains.indices, gains.values) if g > 0]  # bounded by the splits of all trees
    ranked = spark.createDataFrame([(i, g, 1 + sum(other > g for _, other in split_on)) for i, g in split_on],
                                   "SPLIT_POSITION long, IMPORTANCE double, RANK long")
    stages = spark.createDataFrame([*column_stages(t).items()], "COLUMN string, STAGE string")
    features = m.preparation.feature_table().join(F.broadcast(stages), F.col("SOURCE") == F.col("COLUMN"))  # one row per column
    return features.join(ranked, "SPLIT_POSITION", "left").select(
        "FEATURE", F.col("STAGE").alias("SOURCE"), F.coalesce("IMPORTANCE", F.lit(0.0)).alias("IMPORTANCE"),
        F.coalesce("RANK", F.lit(1 + len(split_on))).cast("long").alias("RANK"))


def boosting_round_curve(spark: SparkSession, m: PreparedMatrices, run_dir: str, seed: int) -> DataFrame:
    """Log loss and AUC on the holdout after each boosting round, and which round has the lowest loss."""
    model, rows = saved_trees(spark, run_dir), split_rows(m, seed)[1].select("SK_ID_CURR", "TARGET", "vec")
    for i, tree in enumerate(model.trees):
        rows = tree.setFeaturesCol("vec").setPredictionCol(f"tree_{i}").transform(rows)
    weighted = F.array(*(F.lit(w) * F.col(f"tree_{i}") for i, w in enumerate(model.treeWeights)))
    rows.select("TARGET", weighted.alias("parts")).write.parquet(f"{run_dir}/round-parts")
    parts, n = spark.read.parquet(f"{run_dir}/round-parts"), len(model.treeWeights)
    margins = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda r: F.struct(
        r.cast("long").alias("ROUND"), F.aggregate(F.slice("parts", 1, r), F.lit(0.0), lambda a, x: a + x).alias("margin")))
    scored = parts.select("TARGET", F.inline(margins)).withColumn("PROBABILITY", 1 / (1 + F.exp(-2 * F.col("margin"))))
    loss = F.log1p(F.exp(F.when(F.col("TARGET") == 1, -2.0).otherwise(2.0) * F.col("margin")))
    losses = scored.groupBy("ROUND").agg(F.avg(loss).alias("HOLDOUT_LOG_LOSS"))
    aucs = roc_auc(scored, "PROBABILITY", "TARGET", by=["ROUND"]).select("ROUND", F.col("AUC").alias("HOLDOUT_AUC"))
    curve = sorted(tuple(r) for r in losses.join(aucs, "ROUND").collect())  # one row per round
    best = min(curve, key=lambda r: (r[1], r[0]), default=None)
    return spark.createDataFrame([(*r, r == best) for r in curve],
                                 "ROUND long, HOLDOUT_LOG_LOSS double, HOLDOUT_AUC double, IS_BEST boolean")


def holdout_scores(spark: SparkSession, m: PreparedMatrices, run_dir: str, seed: int) -> DataFrame:
    """(SK_ID_CURR, TARGET, NETWORK, TREES): what both saved models of a run say about the shared holdout."""
    network = Network.load(spark, f"{latest_saved(spark, f'{run_dir}/models', 'network')}/model")
    keep = ["SK_ID_CURR", "TARGET"]
    rows = class_probability(saved_trees(spark, run_dir), split_rows(m, seed)[1], [*keep, "features", "places"]).select(
        *keep, "features", "places", F.col("PROBABILITY").alias("TREES"))
    scores = class_probability(network, rows, [*keep, "TREES"]).select(*keep, F.col("PROBABILITY").alias("NETWORK"), "TREES")
    scores.write.parquet(f"{run_dir}/scores/holdout")
    return spark.read.parquet(f"{run_dir}/scores/holdout")


def blend_weight_sweep(scores: DataFrame) -> DataFrame:
    """AUC of network and trees blended at eleven weights, from the trees alone to the network alone."""
    share = F.col("NETWORK_PCT") / 100
    blends = scores.withColumn("NETWORK_PCT", F.explode(F.array(*(F.lit(p).cast("long") for p in range(0, 101, 10))))).withColumn(
        "SCORE", share * F.col("NETWORK") + (1 - share) * F.col("TREES"))
    return roc_auc(blends, "SCORE", "TARGET", by=["NETWORK_PCT"]).select(
        "NETWORK_PCT", F.col("AUC").alias("HOLDOUT_AUC"), (F.col("N_POS") + F.col("N_NEG")).alias("HOLDOUT_ROWS"))


def score_calibration(scores: DataFrame, work_dir: str, weights: tuple[float, float] = BLEND_WEIGHTS) -> DataFrame:
    """Mean blended score and observed default rate per score decile; equal scores share a decile.

    Distinct scores are laid out in ranges, and each range's ranks start where
    the ranges below it end, so no task sorts all scores.
    """
    spark = scores.sparkSession
    blended = scores.select("TARGET", (weights[0] * F.col("NETWORK") + weights[1] * F.col("TREES")).alias("SCORE"))
    counts = blended.groupBy("SCORE").agg(F.count("*").alias("n"), F.count_if(F.col("TARGET") == 1).alias("defaults"))
    ranges = 2 + scores.count() // SCORES_PER_RANGE
    counts.repartitionByRange(ranges, "SCORE").withColumn("part", F.spark_partition_id()).write.parquet(f"{work_dir}/scores")
    counts = spark.read.parquet(f"{work_dir}/scores")
    sizes = sorted((r["part"], r["n"]) for r in counts.groupBy("part").agg(F.sum("n").alias("n")).collect())  # one per range
    starts = spark.createDataFrame(list(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=0))),
                                   "part int, start long")
    total = sum(n for _, n in sizes)
    lower = Window.partitionBy("part").orderBy("SCORE").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("start") + F.coalesce(F.sum("n").over(lower), F.lit(0))
    placed = counts.join(F.broadcast(starts), "part").withColumn("DECILE", 1 + F.floor(10 * below / F.lit(total)))
    return placed.groupBy("DECILE").agg(
        F.sum("n").alias("APPLICANTS"), F.sum("defaults").alias("DEFAULTS"),
        (F.sum(F.col("SCORE") * F.col("n")) / F.sum("n")).alias("MEAN_SCORE"),
        (F.sum("defaults") / F.sum("n")).alias("DEFAULT_RATE"))


def holdout_auc_range(scores: DataFrame, weights: tuple[float, float] = BLEND_WEIGHTS) -> DataFrame:
    """The AUC of network, trees and blend with its 95 % range, and the same for the blend's gain over the trees.

    The range follows from how much the standings of single applicants vary, in each
    class on its own.  The gain is judged by the differences per applicant, since both
    models score the same people.  Bounds are NULL with fewer than two applicants in a class.
    """
    blended = weights[0] * F.col("NETWORK") + weights[1] * F.col("TREES")
    models = F.array(*(F.struct(F.lit(m).alias("MODEL"), s.alias("SCORE")) for m, s in (
        ("network", F.col("NETWORK")), ("trees", F.col("TREES")), ("blend", blended))))
    standings = row_standings(scores.select("SK_ID_CURR", "TARGET", F.inline(models)), "SCORE", "TARGET", ["MODEL"])
    of = {m: F.max(F.when(F.col("MODEL") == m, F.col("STANDING"))) for m in ("network", "trees", "blend")}
    each = standings.groupBy("SK_ID_CURR", "TARGET").agg(*(x.alias(m) for m, x in of.items())).withColumn(
        "blend_minus_trees", F.col("blend") - F.col("trees"))
    stacked = melt(each, ["TARGET"], [(m, F.col(m)) for m in (*of, "blend_minus_trees")], "MODEL", "X")
    positive, negative = F.when(F.col("TARGET") == 1, F.col("X")), F.when(F.col("TARGET") == 0, F.col("X"))
    spread = F.sqrt(F.var_samp(positive) / F.count(positive) + F.var_samp(negative) / F.count(negative))
    found = stacked.groupBy("MODEL").agg(F.avg(positive).alias("AUC"), (1.96 * spread).alias("reach"))
    least = F.when(F.col("MODEL") == "blend_minus_trees", -1.0).otherwise(0.0)
    bound = lambda x: F.when(F.col("reach").isNotNull(), F.least(F.greatest(x, least), F.lit(1.0)))
    return found.select("MODEL", "AUC", bound(F.col("AUC") - F.col("reach")).alias("LOWER"), bound(F.col("AUC") + F.col("reach")).alias("UPPER"))
