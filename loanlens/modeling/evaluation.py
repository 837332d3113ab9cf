"""Ranking metrics and the early-stopping rule.

:func:`roc_auc` is exact (ties count one half) and distributed: scores are
reduced to (score, positives, negatives) and laid out in ranges, and each range
goes on counting where the ranges below it end, so no task ever sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.ordered import stored

#: Distinct scores that one task ranks, about.
SCORES_PER_RANGE = 100_000


def _score_counts(scored: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*by, F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _group_key(by: list[str]):
    return F.concat_ws("\u0001", *[F.col(c).cast("string") for c in by]) if by else F.lit("")


def placed_scores(counts: DataFrame, by: list[str]) -> DataFrame:
    """Add to each distinct score how many rows of either class score lower in its group: pos_below and neg_below."""
    ranges = 1 + counts.count() // SCORES_PER_RANGE
    laid_out = counts.withColumn("_g", _group_key(by)).repartitionByRange(ranges, "_g", "s").withColumn("_range", F.spark_partition_id())
    kept = stored(laid_out, "score-ranges")
    earlier = Window.partitionBy("_g").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("_g", "_range").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    totals = kept.groupBy("_g", "_range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    starts = totals.select("_g", "_range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in "pn"))
    return kept.join(starts, ["_g", "_range"]).select(
        *counts.columns, *((F.col(f"_{c[0]}") + F.coalesce(F.sum(c).over(lower), F.lit(0))).alias(f"{c}_below") for c in ("pos", "neg")))


def _auc_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Exact AUC per group from (group, score, positives, negatives) rows."""
    beaten = F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    total = placed_scores(counts, by).groupBy(*by).agg(
        F.sum("pos").cast("long").alias("N_POS"), F.sum("neg").cast("long").alias("N_NEG"), F.sum(beaten).alias("c"))
    return total.select(
        *by,
        F.when((F.col("N_POS") > 0) & (F.col("N_NEG") > 0),
               F.col("c") / (F.col("N_POS").cast("double") * F.col("N_NEG"))).alias("AUC"),
        "N_POS", "N_NEG")


def row_standings(scored: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """Add STANDING to rows labelled 0 or 1: the share of the other class that the score ranks on the right side of the row.

    Ties count half, and the mean over either class is the AUC of the group.
    """
    placed = placed_scores(_score_counts(scored, score, label, by), by)
    totals = placed.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    right = F.when(F.col(label) == 1, (F.col("neg_below") + F.col("neg") / 2) / F.col("N")).otherwise(
        (F.col("P") - F.col("pos_below") - F.col("pos") / 2) / F.col("P"))
    rows = scored.where(F.col(label).isin(0, 1)).withColumn("s", F.col(score).cast("double"))
    return rows.join(placed, [*by, "s"]).join(totals, by).select(*scored.columns, right.alias("STANDING"))


def roc_auc(scored: DataFrame, score: str, label: str, by: list[str] | None = None) -> DataFrame:
    """(by..., AUC, N_POS, N_NEG): exact area under the ROC curve, ties counting one half.

    Without ``by`` the result is one row, also for an empty input (AUC NULL).
    """
    by = list(by or [])
    result = _auc_from_counts(_score_counts(scored, score, label, by), by)
    if by:
        return result
    empty = scored.sparkSession.createDataFrame([(None, 0, 0)], "AUC double, N_POS long, N_NEG long")
    return result.unionByName(empty).groupBy().agg(F.max("AUC").alias("AUC"), F.max("N_POS").alias("N_POS"),
                                                   F.max("N_NEG").alias("N_NEG"))


def roc_auc_value(scored: DataFrame, score: str, label: str) -> float | None:
    return roc_auc(scored, score, label).first()["AUC"]


def binned_roc_auc(scored: DataFrame, score: str, label: str, bins: int = 1000) -> DataFrame:
    """One row (AUC): scores in [0, 1] grouped into ``bins`` equal-width bins before ranking."""
    binned = scored.withColumn("_bin", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("double"))
    return roc_auc(binned, "_bin", label).select("AUC")


def stop_round(metrics: list[float], patience: int = 4, first_checked: int = 2) -> int | None:
    """The round at which training stops: the ``patience``-th consecutive round, counted from
    ``first_checked``, that fails to beat the best earlier metric; None if it never happens."""
    stale = 0
    for r, m in enumerate(metrics):
        if r >= first_checked:
            best = max(metrics[:r])
            stale = stale + 1 if m <= best else 0
            if stale >= patience:
                return r
    return None


def early_stop_round(history: DataFrame, round_col: str, metric_col: str, patience: int = 4,
                     first_checked: int = 2, run_col: str | None = None) -> DataFrame:
    """(STOP_ROUND, ROUNDS) per run of a round history, by the rule of :func:`stop_round`.

    Windows are partitioned by run; one training run has at most a few hundred rounds.
    """
    run = F.col(run_col) if run_col else F.lit(0)
    h = history.withColumn("_run", run)
    w = Window.partitionBy("_run").orderBy(round_col)
    best_before = F.max(metric_col).over(w.rowsBetween(Window.unboundedPreceding, -1))
    h = h.withColumn("_stale", (F.col(round_col) >= first_checked) & (F.col(metric_col) <= best_before))
    last_fresh = F.max(F.when(~F.col("_stale"), F.col(round_col))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    h = h.withColumn("_streak", F.col(round_col) - last_fresh)
    out = h.groupBy("_run").agg(F.min(F.when(F.col("_streak") >= patience, F.col(round_col))).cast("long")
                                .alias("STOP_ROUND"), F.count(F.lit(1)).alias("ROUNDS"))
    return out.drop("_run") if run_col is None else out.withColumnRenamed("_run", run_col)
