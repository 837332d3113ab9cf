"""Model training on small shapes: probabilities in range, deterministic, reloadable."""

import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.modeling import models
from loanlens.modeling.network import Network
from loanlens.modeling.rounds import run_balanced_rounds
from loanlens.modeling.evaluation import roc_auc_value, stop_round
from loanlens.plans import scoring


def test_trees_score_in_range_and_reload_identically(spark, sf001, tmp_path):
    fit, hold, test_rows, _ = jobs._numeric_rows(spark, sf001, scaled=False)
    model = models.train_boosted_trees(fit, seed=3, rounds=5)
    scores = {r["SK_ID_CURR"]: r["PROBABILITY"] for r in models.class_probability(model, test_rows, ["SK_ID_CURR"]).collect()}
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    model.save(str(tmp_path / "m"))
    again = GBTClassificationModel.load(str(tmp_path / "m"))
    assert scores == {r["SK_ID_CURR"]: r["PROBABILITY"]
                      for r in models.class_probability(again, test_rows, ["SK_ID_CURR"]).collect()}


def test_trees_make_their_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    def number(i):
        made.add(1)
        return [float(i % 7)]

    rows = spark.range(200).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 2).alias("TARGET"),
                                   F.udf(number, "array<double>").asNondeterministic()("id").alias("features"))
    models.train_boosted_trees(models.as_training_rows(rows), seed=1, rounds=1)
    assert made.value == 200


def test_balanced_rounds_history_is_consistent(spark, sf001, tmp_path):
    fit, hold, _, width = jobs._numeric_rows(spark, sf001, scaled=True)
    result = run_balanced_rounds(spark, fit, hold, 5, Network.new(width, (), (8,), 5), str(tmp_path), max_rounds=6, passes=5)
    history = result.history
    assert [h[0] for h in history] == list(range(len(history)))
    assert history[0][4] >= 0
    for prev, cur in zip(history, history[1:]):
        assert cur[3] >= prev[4]
    stop = stop_round([h[2] for h in history])
    assert stop is None or stop == history[-1][0]
    assert all(0.0 <= h[1] <= 1.0 and 0.0 <= h[2] <= 1.0 for h in history)


def test_network_slopes_equal_small_changes():
    draw = np.random.default_rng(3)
    network = Network.new(2, (3, 2), (5, 4), seed=1)
    values, labels = draw.random((6, 2)), np.array([0.0, 1, 1, 0, 1, 0])
    selected = network.selected(np.array([[0, 1], [2, -1], [-1, 0], [1, 1], [2, 0], [-1, -1]]))
    masks = [(draw.random((6, n)) < 0.7) / 0.7 for n in network.hidden]

    def loss():
        return -np.log(network.forward(values, selected, masks)[-1][np.arange(6), labels.astype(int)]).mean()

    for weights, slopes in zip(network.weights, network.slopes(values, selected, labels, masks)):
        for at in np.ndindex(weights.shape):
            given, weights[at] = weights[at], weights[at] + 1e-6
            up = loss()
            weights[at] = given - 1e-6
            assert slopes[at] == pytest.approx((up - loss()) / 2e-6, abs=1e-6)
            weights[at] = given


def test_training_batch_takes_only_the_text_values_it_has():
    network = Network.new(1, (1000, 2), (4,), seed=1)
    used, inputs = network.batch_inputs(np.array([[0.5], [0.25]]), network.selected(np.array([[700, -1], [3, 1]])))
    assert used.tolist() == [0, 4, 701, 1002] and inputs.tolist() == [[0.5, 0, 1, 0], [0.25, 1, 0, 1]]


def test_network_learns_and_repeats_whatever_the_layout(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 700)  # several partitions are averaged
    draw = random.Random(2)
    rows = [(i, [draw.random(), draw.random()], [draw.randrange(3)]) for i in range(3000)]  # made up
    df = spark.createDataFrame([(i, x, p, float((x[0] > 0.5) != (p[0] == 1))) for i, x, p in rows],
                               "SK_ID_CURR long, features array<double>, places array<int>, label double")
    scores = []
    for parts in (3, 5):
        model = models.train_network(df.repartition(parts), Network.new(2, (3,), (16, 8), 1), seed=1, passes=400)
        scored = models.class_probability(model, df, ["SK_ID_CURR", "label"])
        scores.append({r[0]: r["PROBABILITY"] for r in scored.collect()})
    assert scores[0] == scores[1] and roc_auc_value(scored, "PROBABILITY", "label") > 0.95


def test_network_ranks_held_out_applicants(spark):
    found = jobs.train_mlp(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert roc_auc_value(found, "PROBABILITY", "TARGET") > 0.6


def test_text_column_of_very_many_values_is_prepared_and_scored(spark, tmp_path):
    n = 100_000
    train = spark.range(n + 20).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 3 == 0).cast("long").alias("TARGET"),
                                       F.concat(F.lit("note "), F.least("id", F.lit(n - 1))).alias("NOTE"), (F.col("id") % 3).alias("X"))
    test = train.drop("TARGET")
    m = scoring.prepare_matrices(spark, train, test, str(tmp_path))
    assert m.preparation.groups == {"NOTE": n}
    trees = scoring.boosted_tree_scoring(spark, m, str(tmp_path), 1, rounds=1)
    network = scoring.balanced_network_scoring(spark, m, str(tmp_path), 1, hidden=(4,), max_rounds=1, passes=1)
    scored = scoring.blended_submission(spark, test.select("SK_ID_CURR"), network, trees, str(tmp_path / "out"))
    assert scored.where("TARGET between 0 and 1").count() == n + 20
    lines = [line for f in (tmp_path / "out").glob("*.csv") for line in f.read_text().splitlines()]
    assert set(line for line in lines if "S" in line) == {"SK_ID_CURR,TARGET"} and sum("S" not in line for line in lines) == n + 20
    with pytest.raises(Exception, match="SK_ID_CURR|score"):
        scoring.blend(test.select("SK_ID_CURR"), network, trees.where("SK_ID_CURR != 5")).collect()
