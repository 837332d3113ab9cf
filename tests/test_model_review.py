"""Model reviews: their laws on a small fitted run, and deciles against counting."""

import math
import os
import random
import statistics
import threading

import pytest
from pyspark.sql import functions as F

from loanlens.modeling.store import mark_saved
from loanlens.plans.applicant import applicant_feature_table, history_feature_tables, scored_applicants
from loanlens.plans import cross_validation, model_review, scoring
from loanlens.sources.tables import Tables
from tests.conftest import rows_of

SEED = 7


@pytest.fixture(scope="module")
def small_run(spark, sf001, tmp_path_factory):
    run_dir, t = f"{tmp_path_factory.mktemp('runs')}/{scoring.RUN_PREFIX}-1", Tables(spark, sf001)
    m = scoring.model_ready_matrices(spark, t, run_dir)
    scoring.boosted_tree_scoring(spark, m, run_dir, SEED, rounds=4)
    scoring.balanced_network_scoring(spark, m, run_dir, SEED, hidden=(6,), max_rounds=2, passes=5)
    auc = {name: spark.read.parquet(f"{run_dir}/metrics/{name}").first()["HOLDOUT_AUC"] for name in ("trees", "network")}
    return t, m, run_dir, auc


def test_importance_covers_every_feature(spark, small_run):
    t, m, run_dir, _ = small_run
    rows = {r["FEATURE"]: r for r in model_review.feature_importance(spark, t, m, run_dir).collect()}
    assert sorted(rows) == sorted(r["FEATURE"] for r in m.preparation.feature_table().collect())
    assert math.isclose(sum(r["IMPORTANCE"] for r in rows.values()), 1, abs_tol=1e-6)
    assert all(r["RANK"] == 1 + sum(o["IMPORTANCE"] > r["IMPORTANCE"] for o in rows.values()) for r in rows.values())
    assert (rows["PREV_COUNT_x"]["SOURCE"], rows["PREV_COUNT_y"]["SOURCE"], rows["AMT_CREDIT"]["SOURCE"]) == \
        ("pos", "instalments", "application")


def test_round_curve_ends_at_the_recorded_auc(spark, small_run):
    _, m, run_dir, auc = small_run
    rows = model_review.boosting_round_curve(spark, m, run_dir, SEED).orderBy("ROUND").collect()
    assert [r["ROUND"] for r in rows] == [1, 2, 3, 4] and sum(r["IS_BEST"] for r in rows) == 1
    assert math.isclose(rows[-1]["HOLDOUT_AUC"], auc["trees"], abs_tol=1e-9)


def test_weight_sweep_ends_at_each_model(spark, small_run):
    _, m, run_dir, auc = small_run
    rows = {r["NETWORK_PCT"]: r for r in model_review.blend_weight_sweep(
        model_review.holdout_scores(spark, m, run_dir, SEED)).collect()}
    assert sorted(rows) == list(range(0, 101, 10)) and len({r["HOLDOUT_ROWS"] for r in rows.values()}) == 1
    assert math.isclose(rows[0]["HOLDOUT_AUC"], auc["trees"]) and math.isclose(rows[100]["HOLDOUT_AUC"], auc["network"])


def test_stored_models_score_a_later_batch_alike(spark, small_run, tmp_path):
    t, _, run_dir, _ = small_run
    root = os.path.dirname(run_dir)
    with pytest.raises(FileNotFoundError):
        scoring.saved_model_scoring(spark, t, root, str(tmp_path))
    mark_saved(spark, run_dir)
    network, trees = (spark.read.parquet(f"{run_dir}/scores/{name}") for name in ("network", "trees"))
    given = {r[0]: r[1] for r in scoring.blend(t.application_test.select("SK_ID_CURR"), network, trees).collect()}
    again = scoring.saved_model_scoring(spark, t, root, str(tmp_path)).collect()
    assert len(again) == len(given) and all(math.isclose(given[r[0]], r[1], abs_tol=1e-9) for r in again)


def test_both_models_are_fitted_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)  # breaks if one fit waits for the other to end
    monkeypatch.setattr(scoring, "boosted_tree_scoring", lambda *_: both.wait() >= 0 and "trees")
    monkeypatch.setattr(scoring, "balanced_network_scoring", lambda *_: both.wait() >= 0 and "network")
    assert scoring.both_models_scoring(spark, None, "", SEED) == ("network", "trees")


def test_scored_applicants_equal_their_rows_in_the_whole_table(spark, sf001):
    t = Tables(spark, sf001)
    found, whole = scored_applicants(t), applicant_feature_table(t).where("SPLIT = 'test'")
    assert rows_of(found) == rows_of(whole, found.columns)
    ids = t.application_test.select("SK_ID_CURR")
    for table in history_feature_tables(t, ids).values():  # no work for others
        assert table.join(ids, "SK_ID_CURR", "left_anti").isEmpty()


def test_deciles_equal_counting_lower_scores(spark, tmp_path):
    draw = random.Random(1)
    rows = [(int(draw.random() < 0.3), draw.randrange(40) / 40) for _ in range(300)]  # made up, with many ties
    scores = spark.createDataFrame([(i, y, s, s) for i, (y, s) in enumerate(rows)],
                                   "SK_ID_CURR long, TARGET int, NETWORK double, TREES double")
    expected = {}
    for y, s in rows:
        decile = 1 + 10 * sum(o < s for _, o in rows) // len(rows)
        n, defaults = expected.get(decile, (0, 0))
        expected[decile] = n + 1, defaults + y
    found = model_review.score_calibration(scores, str(tmp_path)).collect()
    assert {r["DECILE"]: (r["APPLICANTS"], r["DEFAULTS"]) for r in found} == expected


def test_auc_range_equals_comparing_all_pairs(spark):
    draw = random.Random(4)
    rows = [(i, int(draw.random() < 0.4), draw.randrange(9) / 9, draw.randrange(20) / 20) for i in range(90)]  # made up, with ties
    found = {r["MODEL"]: r for r in model_review.holdout_auc_range(
        spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, NETWORK double, TREES double")).collect()}
    scores = {"network": [r[2] for r in rows], "trees": [r[3] for r in rows], "blend": [0.2 * r[2] + 0.8 * r[3] for r in rows]}
    ones, zeros = [i for i, r in enumerate(rows) if r[1]], [i for i, r in enumerate(rows) if not r[1]]
    wins = {m: {(i, j): (s[i] > s[j]) + (s[i] == s[j]) / 2 for i in ones for j in zeros} for m, s in scores.items()}
    wins["blend_minus_trees"] = {p: w - wins["trees"][p] for p, w in wins["blend"].items()}
    for model, won in wins.items():
        a, b = [statistics.mean(won[i, j] for j in zeros) for i in ones], [statistics.mean(won[i, j] for i in ones) for j in zeros]
        reach = 1.96 * math.sqrt(statistics.variance(a) / len(a) + statistics.variance(b) / len(b))
        auc = statistics.mean(a)
        assert [found[model][c] for c in ("AUC", "LOWER", "UPPER")] == pytest.approx([auc, auc - reach, auc + reach])
    few = spark.createDataFrame([(1, 1, 0.5, 0.5), (2, 0, 0.4, 0.6), (3, 0, 0.1, 0.2)], "SK_ID_CURR long, TARGET int, NETWORK double, TREES double")
    assert {(r["LOWER"], r["UPPER"]) for r in model_review.holdout_auc_range(few).collect()} == {(None, None)}


def test_no_score_depends_on_labels_of_its_own_fold(spark, small_run, tmp_path):
    _, m, _, _ = small_run
    def scores(name, train):
        changed = scoring.PreparedMatrices(train, m.test, m.preparation, m.path)
        rows = cross_validation.out_of_fold_scores(spark, changed, f"{tmp_path}/{name}", SEED, rounds=3).collect()
        assert len(rows) == m.train.count() and all(0 <= r["SCORE"] <= 1 for r in rows)
        return {r["SK_ID_CURR"]: (r["FOLD"], r["SCORE"]) for r in rows}

    given = scores("given", m.train)
    flipped = cross_validation.with_fold(m.train, SEED).withColumn(
        "TARGET", F.when(F.col("FOLD") == 2, 1 - F.col("TARGET")).otherwise(F.col("TARGET"))).drop("FOLD")
    other = scores("flipped", flipped.repartition(5))
    share, n = 4 * math.sqrt(0.16 / len(given)), len(given)
    assert all(abs(sum(f == fold for f, _ in given.values()) / n - 0.2) <= share for fold in range(1, 6))
    assert {i: s for i, s in given.items() if s[0] == 2} == {i: s for i, s in other.items() if s[0] == 2} and given != other
    assert spark.read.parquet(f"{tmp_path}/given/metrics/out-of-fold").count() == 5
