"""Laws that hold whatever the data: keys, partitioning, seeds, error bounds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.modeling import evaluation, sampling
from loanlens.operators.ordered import rank_within_group
from loanlens.operators.statistics import exact_medians, long_median_frame, long_medians, to_long
from loanlens.plans.bureau import bureau_features
from loanlens.plans.instalments import instalment_features
from loanlens.plans.pos import pos_features
from loanlens.sources.tables import Tables
from tests.conftest import rows_of


def test_feature_tables_have_one_row_per_applicant(spark, odd):
    for name in ("bureau_features", "pos_features", "card_features", "instalment_features"):
        df = getattr(jobs, name)(spark, odd)
        assert df.count() == df.select("SK_ID_CURR").distinct().count(), name


def test_applicant_table_keeps_rows_and_width(spark, sf001):
    t = Tables(spark, sf001)
    table = jobs.applicant_feature_table(spark, sf001)
    assert table.count() == t.application_train.count() + t.application_test.count()
    assert len(table.columns) == len(t.application_train.columns) + 1 + 43


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    shuffled_bureau = t.bureau.repartition(13)
    shuffled_balance = t.bureau_balance.repartition(5, "STATUS")
    assert rows_of(bureau_features(t.bureau, t.bureau_balance)) == \
        rows_of(bureau_features(shuffled_bureau, shuffled_balance))
    assert rows_of(pos_features(t.pos_cash_balance)) == rows_of(pos_features(t.pos_cash_balance.repartition(11)))
    assert rows_of(instalment_features(t.installments_payments)) == \
        rows_of(instalment_features(t.installments_payments.repartition(9)))


def test_rank_within_group_matches_a_plain_window(spark):
    random.seed(3)
    rows = [(i, random.choice([1, 1, 1, 2, 3]), random.randint(-50, 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "_seq long, k long, d long")
    got = rank_within_group(df, "k", "d", "_seq", seq_bucket=16)
    expected = {}
    for k in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == k), key=lambda r: (-r[2], r[0]))
        for i, r in enumerate(ordered):
            expected[r[0]] = (i + 1, 0 if i == 0 else ordered[i - 1][2] - r[2])
    assert {r["_seq"]: (r["RANK"], r["GAP"]) for r in got.collect()} == expected


def test_medians_read_the_values_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def value(i):
        read.add(1)
        return float(i)

    rows = spark.range(101).select(F.lit("a").alias("FEATURE"), F.udf(value, "double").asNondeterministic()("id").alias("VALUE"))
    assert long_medians(rows) == {"a": 50.0} and read.value == 2 * 101  # for the sketch, and to count its band


def test_exact_medians_match_sorting(spark):
    random.seed(5)
    values = [random.choice([None, round(random.gauss(0, 10), 1)]) for _ in range(2001)]
    df = spark.createDataFrame([(v, v if v is None else v * 2) for v in values], "a double, b double")
    for col, scale in (("a", 1), ("b", 2)):
        present = sorted(v * scale for v in values if v is not None)
        n = len(present)
        want = (present[(n - 1) // 2] + present[n // 2]) / 2
        assert exact_medians(df, [col])[col] == pytest.approx(want)
    # A very coarse sketch still gives the exact median: the band widens until it holds the middle ranks.
    frame = long_median_frame(to_long(df, [], ["a"]), ["FEATURE"], accuracy=10)
    present = sorted(v for v in values if v is not None)
    n = len(present)
    assert frame.first()["MEDIAN"] == pytest.approx((present[(n - 1) // 2] + present[n // 2]) / 2)


@pytest.mark.parametrize("cells", [1, 3, 4096])
def test_banded_median_cells_match_sorting(spark, monkeypatch, cells):
    from loanlens.operators import statistics

    monkeypatch.setattr(statistics, "BAND_CELLS", cells)
    random.seed(11)
    # Made-up columns: heavy ties, a far outlier (a wide band), infinities, an even count, a sparse group.
    groups = {
        "ties": [float(random.randint(0, 4)) for _ in range(801)],
        "outlier": [random.gauss(0, 1) for _ in range(600)] + [1e12],
        "infinite": [float("-inf"), float("inf"), float("inf")] + [random.uniform(-5, 5) for _ in range(300)],
        "even": [random.uniform(0, 100) for _ in range(500)],
        "tiny": [7.0],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("tiny", None)]
    df = spark.createDataFrame(rows, "FEATURE string, VALUE double")
    for accuracy in (10, 10000):
        got = {r["FEATURE"]: (r["MEDIAN"], r["N"])
               for r in long_median_frame(df, ["FEATURE"], accuracy=accuracy).collect()}
        for g, vs in groups.items():
            present = sorted(vs)
            n = len(present)
            assert got[g] == ((present[(n - 1) // 2] + present[n // 2]) / 2, n), (g, accuracy)


def test_holdout_split_is_seeded_and_near_a_fifth(spark, sf001):
    train = Tables(spark, sf001).application_train.select("SK_ID_CURR")
    a = {r["SK_ID_CURR"]: r["SPLIT"] for r in sampling.holdout_split(train, 11).collect()}
    b = {r["SK_ID_CURR"]: r["SPLIT"] for r in sampling.holdout_split(train.repartition(7), 11).collect()}
    c = {r["SK_ID_CURR"]: r["SPLIT"] for r in sampling.holdout_split(train, 12).collect()}
    assert a == b and a != c
    n = len(a)
    share = sum(v == "holdout" for v in a.values()) / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n)


def test_undersample_keeps_positives_and_about_as_many_negatives(spark, sf001):
    train = Tables(spark, sf001).application_train.select("SK_ID_CURR", "TARGET")
    kept = sampling.undersample(train, 3)
    p = train.where("TARGET = 1").count()
    assert kept.where("TARGET = 1").count() == p
    negatives = kept.where("TARGET = 0").count()
    assert abs(negatives - p) <= 4 * math.sqrt(p)
    assert kept.count() == kept.select("SK_ID_CURR").distinct().count()
    assert rows_of(kept) == rows_of(sampling.undersample(train.repartition(5), 3))


def test_auc_matches_pairwise_count_and_binned_is_close(spark):
    random.seed(9)
    rows = [(round(random.random(), 3), int(random.random() < 0.2)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "s double, y long").repartition(6)
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    exact = evaluation.roc_auc(df, "s", "y").first()
    assert exact["AUC"] == pytest.approx(brute) and exact["N_POS"] == len(pos)
    assert abs(evaluation.binned_roc_auc(df, "s", "y").first()["AUC"] - brute) <= 0.01


def test_stop_rule_agrees_between_python_and_spark(spark):
    random.seed(2)
    for run in range(20):
        metrics = [round(random.random(), 2) for _ in range(random.randint(1, 15))]
        history = spark.createDataFrame(list(enumerate(metrics)), "r long, m double")
        assert evaluation.early_stop_round(history, "r", "m").first()["STOP_ROUND"] == evaluation.stop_round(metrics)


def test_approximate_statistics_stay_within_bounds(spark, sf001):
    distinct = {(r["TABLE_NAME"], r["COLUMN_NAME"]): r["APPROX_DISTINCT"]
                for r in jobs.approx_distinct_ids(spark, sf001).collect()}
    t = Tables(spark, sf001)
    assert len(distinct) == 11
    for (table, column), estimate in distinct.items():
        exact = t.get(table).where(F.col(column).isNotNull()).select(column).distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact, (table, column)
    train = t.application_train
    for r in jobs.approx_feature_quantiles(spark, sf001).where(F.col("FEATURE") == "AMT_CREDIT").collect():
        values = sorted(x["AMT_CREDIT"] for x in train.select("AMT_CREDIT").collect())
        n = len(values)
        below = sum(v < r["VALUE"] for v in values)
        at_most = sum(v <= r["VALUE"] for v in values)
        target = r["QUANTILE"] * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_hot_applicant_does_not_change_other_applicants(spark, sf001):
    t = Tables(spark, sf001)
    full = {r["SK_ID_CURR"]: r for r in instalment_features(t.installments_payments).collect()}
    without = {r["SK_ID_CURR"]: r for r in
               instalment_features(t.installments_payments.where("SK_ID_CURR <> 100001")).collect()}
    assert 100001 in full and 100001 not in without
    assert all(full[k] == v for k, v in without.items())


def test_validation_key_checks_match_pandas(spark, odd):
    from loanlens.plans.profiling import TABLE_KEYS, history_input_validation

    got = {(r["TABLE_NAME"], r["CHECK_NAME"]): (r["FAILED_ROWS"], r["TOTAL_ROWS"])
           for r in history_input_validation(Tables(spark, odd)).collect()}
    assert len(got) == 28
    for name, keys in TABLE_KEYS.items():
        pdf = Tables(spark, odd).get(name).select(*keys).toPandas()
        sizes = pdf.groupby(list(keys), dropna=False).size()
        assert got[(name, "null_key")] == (int(pdf[list(keys)].isna().any(axis=1).sum()), len(pdf))
        assert got[(name, "duplicate_key")] == (int(sizes[sizes > 1].sum()), len(pdf))
