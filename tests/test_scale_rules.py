"""Behaviour that must hold for tables much larger than those of the other tests."""

import random

import pytest
from pyspark.sql import functions as F

from loanlens.modeling.models import as_training_rows, class_probability, train_boosted_trees
from loanlens.modeling.store import latest_saved, mark_saved
from loanlens.operators.statistics import long_medians
from loanlens.plans import applicant, as_of, instalments, pos, preparation
from loanlens.plans.profiling import approx_feature_quantiles
from loanlens.sources.tables import Tables


def test_text_column_with_very_many_values_encodes(spark):
    n = 100_050
    train = spark.range(n).select(F.col("id").alias("SK_ID_CURR"), F.lit(0).alias("TARGET"),
                                  F.concat(F.lit("note "), "id").alias("NOTE"),
                                  F.when(F.col("id") % 2 == 0, "Y").otherwise("N").alias("OWNS"))
    test = train.drop("TARGET").where(F.col("SK_ID_CURR") < 5)
    codes = preparation.binary_codes(train, test)
    assert {r[0] for r in codes.select("COLUMN_NAME").distinct().collect()} == {"OWNS"}
    kept = {r["FEATURE"]: r["POSITION"] for r in preparation.aligned_columns(spark, train, test).collect()}
    assert kept == {"OWNS": 1} | {f"NOTE_note {i}": i + 2 for i in range(5)}


def test_tree_scores_do_not_depend_on_the_layout_of_rows(spark):
    random.seed(5)
    rows = [(i, int(random.random() < 0.3), [random.random(), random.random() * 9]) for i in range(12_000)]  # made up
    df = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, features array<double>")
    scores = []
    for parts in (4, 7):
        laid_out = as_training_rows(df.repartition(parts))
        model = train_boosted_trees(laid_out, seed=1, rounds=3)
        scores.append({r[0]: r[1] for r in class_probability(model, laid_out, ["SK_ID_CURR"]).collect()})
    assert max(abs(scores[0][k] - scores[1][k]) for k in scores[0]) < 1e-6


def test_point_of_sale_sums_are_narrow(spark, sf001):
    sums = pos.loan_month_sums(Tables(spark, sf001).pos_cash_balance)
    assert len(sums.columns) < 2 * len(pos.POS_STATUSES)  # a row of sums per loan and month: no room for a counter per status


def test_point_of_sale_features_scan_their_table_once(spark, sf001):
    table = Tables(spark, sf001).pos_cash_balance
    for job in (pos.pos_features, pos.pos_loan_delinquency):
        plan = job(table)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1


def test_point_of_sale_rows_are_summed_before_they_are_copied_to_cutoffs(spark, sf001):
    t = Tables(spark, sf001)
    found = as_of.features_as_of_month(t.pos_cash_balance, t.credit_card_balance, t.installments_payments)
    above_scan = found._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
    assert above_scan.rindex("Aggregate") > above_scan.rindex("Generate")


def test_few_rows_of_a_loan_are_copied_to_cutoffs_for_the_same_features(spark):
    def rows_of(df):
        return sorted(map(repr, df.collect()))

    months = [(1, 10, -m, 12.0, float(m) if m % 5 else None, "Active" if m % 2 else None, m % 3, 0) for m in range(40)]
    odd = [(1, 10, -6, None, 3.0, "Signed", 9, None), (1, 11, -6, 2.0, None, "Active", None, 1), (1, 11, -9, 2.0, 2.0, "Active", 4, 1),
           (None, 10, -1, 1.0, 1.0, "Active", 1, 1), (None, 12, -1, 1.0, 1.0, "Active", 1, 1), (2, None, -7, 1.0, 1.0, "Active", 1, 1),
           (2, None, -30, 1.0, 1.0, "Active", 5, 1), (3, 13, None, 1.0, 1.0, "Active", 1, 1), (3, 13, 4, 1.0, 1.0, "Active", 1, 1)]
    sums = pos.loan_month_sums(spark.createDataFrame(months + odd + odd[:3], "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, "
                                                     "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long"))
    fewer, known = as_of.months_to_copy(sums, as_of.CUTOFFS), F.col("MONTHS_BALANCE") <= F.col("CUTOFF")
    assert fewer.where("SK_ID_PREV = 1 and SK_ID_CURR = 10").count() <= 3 * len(as_of.CUTOFFS)
    assert rows_of(pos.features_from_sums(as_of.known_at(fewer, as_of.CUTOFFS, known))) == rows_of(
        pos.features_from_sums(as_of.known_at(sums, as_of.CUTOFFS, known)))

    paid = [(n, 1, 10, 1.0, n // 2, -30.0 * (40 - n), None if n % 7 == 0 else -30.0 * (40 - n) + 100, 5.0, 4.0) for n in range(41)]
    odd = [(50, None, 10, 1.0, 3, -400.0, -400.0, 5.0, 5.0), (51, None, 12, 1.0, 3, -10.0, -10.0, 5.0, 5.0), (52, 2, None, 1.0, 1, -200.0, None, 5.0, None),
           (53, 2, 14, None, None, -10.0, -10.0, 5.0, 5.0), (54, 3, 13, 1.0, None, -900.0, -10.0, 5.0, 5.0), (55, 3, 13, 1.0, 2, None, -10.0, 5.0, 5.0)]
    payments = spark.createDataFrame(paid + odd + odd[:3], "_seq long, SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, "
                                     "NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    fewer, due = as_of.latest_payments(payments, as_of.CUTOFFS), F.col("DAYS_INSTALMENT") <= as_of.DAYS_PER_MONTH * F.col("CUTOFF")
    assert fewer.where("SK_ID_PREV = 1").count() == len(as_of.CUTOFFS)
    assert rows_of(instalments.instalment_features(as_of.known_at(fewer, as_of.CUTOFFS, due))) == rows_of(
        instalments.instalment_features(as_of.known_at(payments, as_of.CUTOFFS, due)))


def test_saved_preparation_fills_numbers_that_were_never_missing(spark, sf001, tmp_path):
    train = Tables(spark, sf001).application_train.select("SK_ID_CURR", "TARGET", "AMT_CREDIT", "DAYS_BIRTH")
    preparation.fit_preparation(train).save(spark, str(tmp_path))
    later = train.limit(1).withColumn("AMT_CREDIT", F.lit(None).cast("double"))
    row = preparation.FittedPreparation.load(spark, str(tmp_path)).transform(later).first()
    assert all(v is not None for v in row["features"])


def test_shape_audit_reads_every_history(spark, sf001):
    t = Tables(spark, sf001)
    t.bureau = t.bureau.select("*", F.raise_error(F.lit("read")).cast("long").alias("x")).drop("AMT_CREDIT_SUM_DEBT") \
        .withColumn("AMT_CREDIT_SUM_DEBT", F.col("x").cast("double"))
    with pytest.raises(Exception, match="read"):
        applicant.shape_audit(t).collect()


def test_quantiles_of_a_wholly_missing_column_are_null(spark, sf001):
    t = Tables(spark, sf001)
    t.application_train = t.application_train.withColumn("AMT_ANNUITY", F.lit(None).cast("double"))
    found = approx_feature_quantiles(t).where("FEATURE = 'AMT_ANNUITY'").collect()
    assert [r["VALUE"] for r in found] == [None] * 5


def test_half_saved_folders_are_ignored(spark, tmp_path):
    for name in ("network-1", "network-2"):
        (tmp_path / name).mkdir()
    mark_saved(spark, str(tmp_path / "network-1"))
    assert latest_saved(spark, str(tmp_path), "network").endswith("network-1")


def test_medians_of_no_rows(spark):
    assert long_medians(spark.createDataFrame([], "FEATURE string, VALUE double")) == {}
