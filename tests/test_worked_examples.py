"""Hand-worked examples: small invented tables with the expected feature values."""

import pytest

from loanlens.modeling.evaluation import early_stop_round, roc_auc, stop_round
from loanlens.modeling.sampling import hard_examples
from loanlens.plans.bureau import bureau_features
from loanlens.plans.card import card_features
from loanlens.plans.instalments import instalment_features
from loanlens.plans.pos import pos_features, pos_status_mix
from loanlens.plans.preparation import fit_preparation, imputed_values, long_matrix, min_max_scaled
from loanlens.plans.scoring import blend

BUREAU_SCHEMA = ("_seq long, SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_TYPE string, "
                 "DAYS_CREDIT long, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, "
                 "AMT_CREDIT_SUM_OVERDUE double, CNT_CREDIT_PROLONG long")


def by_key(df, key="SK_ID_CURR"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_bureau_example(spark):
    bureau = spark.createDataFrame([
        (1, 1, 11, "Closed", "car", -100, -10.0, 1000.0, 0.0, 0.0, 0),
        (2, 1, 12, "Active", "card", -400, 0.0, 3000.0, 1000.0, 50.0, 3),
        (3, 1, 13, None, "card", -250, None, None, None, None, None),
        (4, 1, 14, "Closed", "car", -700, -300.0, 1000.0, 0.0, 0.0, 1),
        (5, 2, 21, "Active", "car", -30, 200.0, 0.0, 500.0, 0.0, 0),
        (6, 3, 31, "Closed", "car", -60, -5.0, 200.0, -50.0, 10.0, 0),
    ], BUREAU_SCHEMA)
    balance = spark.createDataFrame([(1, 11, -1, "C"), (2, 11, -2, "0"), (3, 12, 0, "1"), (4, 21, -5, "0"),
                                     (5, 21, -3, "2")], "_seq long, SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    got = by_key(bureau_features(bureau, balance))
    expected = {
        "AVERAGE_LOAN_TYPE": (2, 1, 1), "ACTIVE_LOANS_PERCENTAGE": (50, 100, 0), "DAYS_DIFF_MEAN": (150, 0, 0),
        "CREDIT_ENDDATE_PERCENTAGE": (50, 100, 0), "DEBT_CREDIT_RATIO": (20, 0, 25), "OVERDUE_DEBT_RATIO": (5, 0, 20),
        "AVG_CREDITDAYS_PROLONGED": (1, 0, 0), "MONTHS_BALANCE_LATEST": (-1, -3, 0), "STATUS_LATEST": ("C", "X", "X"),
    }
    for feature, values in expected.items():
        for applicant, value in zip((1, 2, 3), values):
            assert got[applicant][feature] == pytest.approx(value, abs=1e-9) if not isinstance(value, str) \
                else got[applicant][feature] == value, (feature, applicant)


def test_applicant_without_latest_rows_has_no_pos_features(spark):
    """Loan 101 ends under applicant 2, so applicant 1 holds none of its latest rows."""
    rows = [(101, 1, -3, 12.0, 2.0, "Active", 3, 3), (101, 2, -2, 12.0, 1.0, "Signed", 5, 0)]
    pos = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, "
                                      "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long")
    got, mix = by_key(pos_features(pos)), by_key(pos_status_mix(pos))
    assert set(got) == {2} and (got[2]["PREV_COUNT"], got[2]["SK_DPD_SUM_MEAN"]) == (1, 8)
    assert {k: (r["NAME_CONTRACT_STATUS_Active_MEAN"], r["NAME_CONTRACT_STATUS_Signed_MEAN"]) for k, r in mix.items()} == {1: (0, 0), 2: (0, 1)}


def test_pos_example(spark):
    pos = spark.createDataFrame([
        (101, 1, -3, 12.0, 2.0, "Active", 3, 3), (101, 1, -2, 12.0, 1.0, "Active", 6, 3),
        (101, 1, -1, 12.0, 0.0, "Completed", 0, 0), (102, 1, -5, 6.0, 4.0, "Active", 10, 0),
        (201, 2, -2, None, None, "Signed", 0, 0), (201, 2, -2, None, None, "Active", 4, 2),
    ], "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE long, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double, "
       "NAME_CONTRACT_STATUS string, SK_DPD long, SK_DPD_DEF long")
    got = by_key(pos_features(pos))
    expected = {
        "PREV_COUNT": (4, 2), "CNT_INSTALMENT_MEAN": (9, 0), "CNT_INSTALMENT_FUTURE_MEAN": (2, 0),
        "SK_DPD_MAX_MEAN": (8, 4), "SK_DPD_SUM_MEAN": (9.5, 4), "SK_DPD_MEAN_MEAN": (6.5, 2),
        "SK_DPD_DEF_MAX_MEAN": (1.5, 2), "SK_DPD_DEF_SUM_MEAN": (3, 2), "SK_DPD_DEF_MEAN_MEAN": (1, 1),
        "LATEST_BALANCE_MEAN": (-3, -2), "NAME_CONTRACT_STATUS_Active_MEAN": (0.5, 0.5),
        "NAME_CONTRACT_STATUS_Completed_MEAN": (0.5, 0), "NAME_CONTRACT_STATUS_Signed_MEAN": (0, 0.5),
        "NAME_CONTRACT_STATUS_Demand_MEAN": (0, 0),
    }
    for feature, values in expected.items():
        for applicant, value in zip((1, 2), values):
            assert got[applicant][feature] == pytest.approx(value, abs=1e-9), (feature, applicant)


def test_card_example(spark):
    card = spark.createDataFrame([
        (301, 1, 500.0, 1000.0, 100.0, 200.0, 2, 50.0, 40.0, 3.0, 0),
        (301, 1, 800.0, 1000.0, 0.0, 200.0, 2, 50.0, 50.0, 4.0, 6),
        (301, 1, 800.0, 2000.0, None, 0.0, 0, 50.0, None, 5.0, None),
        (302, 1, 150.0, 500.0, 0.0, 100.0, 1, None, 10.0, 2.0, 0),
        (401, 2, 100.0, 0.0, None, 0.0, 0, 10.0, 0.0, 1.0, 0),
        (401, 2, 500.0, 1000.0, None, 0.0, 0, 10.0, 0.0, 2.0, 0),
        (501, 3, 0.0, 0.0, 0.0, 50.0, 0, 0.0, 0.0, 0.0, 0),
        (501, 3, 250.0, 1000.0, 50.0, 50.0, 0, 0.0, 0.0, 1.0, 4),
    ], "SK_ID_PREV long, SK_ID_CURR long, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, "
       "AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, CNT_DRAWINGS_CURRENT long, "
       "AMT_INST_MIN_REGULARITY double, AMT_PAYMENT_CURRENT double, CNT_INSTALMENT_MATURE_CUM double, SK_DPD long")
    got = by_key(card_features(card))
    expected = {
        "INSTALLMENTS_PER_LOAN": (3, 2, 1), "CREDIT_LOAD": (0.5, 0, 0.25), "DPD_COUNT": (1, 0, 1),
        "AVG_DPD": (2, 0, 2), "PERCENTAGE_MISSED_PAYMENTS": (25, 100, 0), "CASH_CARD_RATIO": (20, 0, 50),
        "DRAWINGS_RATIO": (10000, 0, 0),
    }
    for feature, values in expected.items():
        for applicant, value in zip((1, 2, 3), values):
            assert got[applicant][feature] == pytest.approx(value, abs=1e-9), (feature, applicant)


def test_instalment_example(spark):
    inst = spark.createDataFrame([
        (1, 601, 1, 1.0, 1, -90.0, -92.0, 100.0, 100.0), (2, 601, 1, 1.0, 2, -60.0, -55.0, 100.0, 30.0),
        (3, 601, 1, 1.0, 2, -60.0, -50.0, 100.0, 70.0), (4, 602, 1, 2.0, 4, -20.0, -29.0, 200.0, 200.0),
        (5, 701, 2, 1.0, 1, -10.0, None, 80.0, None),
    ], "_seq long, SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long, "
       "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    got = by_key(instalment_features(inst))
    expected = {
        "PREV_COUNT": (2, 1), "NUM_INSTALMENT_VERSION_MEAN": (1.5, 1), "DAYS_INSTALMENT_MEAN": (-40, -10),
        "DAYS_ENTRY_PAYMENT_MEAN": (-42, 0), "AMT_INSTALMENT_MEAN": (150, 80), "AMT_PAYMENT_MEAN": (115, 0),
        "LATEST_INSTALMENT_NUMBER_MEAN": (3, 1), "DIFF_AMT_INSTALLMENT_PAYMENT_MEAN": (35, 0),
        "DIFF_DAYS_INSTALLMENT_PAYMENT_MEAN": (2, 0),
    }
    for feature, values in expected.items():
        for applicant, value in zip((1, 2), values):
            assert got[applicant][feature] == pytest.approx(value, abs=1e-9), (feature, applicant)


def names_of(prep):
    return [r["FEATURE"] for r in prep.feature_table().orderBy("POSITION").collect()]


def test_binary_and_one_hot_examples(spark):
    train = spark.createDataFrame([(1, 0, "Y"), (2, 1, "N"), (3, 0, "Y")], "SK_ID_CURR long, TARGET long, C string")
    test = spark.createDataFrame([(9, "N")], "SK_ID_CURR long, C string")
    prep = fit_preparation(train, test)
    assert prep.binary == {"C": ["N", "Y"]}
    codes = {r["SK_ID_CURR"]: r["features"][0] for r in prep.transform(train).collect()}
    assert codes == {1: 1.0, 2: 0.0, 3: 1.0}
    with_null = spark.createDataFrame([(1, 0, "Y"), (2, 1, "N"), (3, 0, None)], "SK_ID_CURR long, TARGET long, C string")
    prep = fit_preparation(with_null, None)
    assert names_of(prep) == ["C_N", "C_Y"]
    rows = long_matrix(prep.transform(with_null), prep, ["SK_ID_CURR"]).collect()
    assert {(r["SK_ID_CURR"], r["FEATURE"]) for r in rows if r["VALUE"] == 1} == {(1, "C_Y"), (2, "C_N")} and len(rows) == 6


def test_alignment_example(spark):
    train = spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (3, 1, "c")], "SK_ID_CURR long, TARGET long, C string")
    test = spark.createDataFrame([(7, "b"), (8, "c"), (9, "d")], "SK_ID_CURR long, C string")
    assert names_of(fit_preparation(train, test)) == ["C_b", "C_c"]


def test_median_and_scaling_examples(spark):
    train = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0), (4, 1, 10.0), (5, 0, None)],
                                  "SK_ID_CURR long, TARGET long, X double")
    test = spark.createDataFrame([(6, None)], "SK_ID_CURR long, X double")
    filled = {r["SK_ID_CURR"]: r["VALUE"] for r in imputed_values(train, test).collect()}
    assert filled[5] == 2.5 and filled[6] == 2.5
    scaled_train = spark.createDataFrame([(1, 0, 0.5), (2, 0, 1.5), (3, 1, 2.9)], "SK_ID_CURR long, TARGET long, X double")
    empty = spark.createDataFrame([], "SK_ID_CURR long, X double")
    got = {r["SK_ID_CURR"]: r["VALUE"] for r in min_max_scaled(scaled_train, empty).collect()}
    assert got == pytest.approx({1: 0.25, 2: 0.75, 3: 1.45})
    small = spark.createDataFrame([(1, 0, 0.2), (2, 1, 0.9)], "SK_ID_CURR long, TARGET long, X double")
    assert {r["SK_ID_CURR"]: r["VALUE"] for r in min_max_scaled(small, empty).collect()} == {1: 0.2, 2: 0.9}
    flat = spark.createDataFrame([(1, 0, 3.0), (2, 1, 3.0)], "SK_ID_CURR long, TARGET long, X double")
    assert {r["SK_ID_CURR"]: r["VALUE"] for r in min_max_scaled(flat, empty).collect()} == {1: 0.0, 2: 0.0}


def test_evaluation_examples(spark):
    errors = spark.createDataFrame([(1, 0, 0.1), (2, 0, 0.1), (3, 0, 0.2), (4, 0, 0.8)],
                                   "SK_ID_CURR long, TARGET long, PROBABILITY double")
    assert [r["SK_ID_CURR"] for r in hard_examples(errors).collect()] == [4]
    scored = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y long")
    assert roc_auc(scored, "s", "y").first()["AUC"] == pytest.approx(0.875)
    metrics = [0.60, 0.70, 0.69, 0.70, 0.68, 0.65, 0.90]
    history = spark.createDataFrame(list(enumerate(metrics)), "r long, m double")
    assert early_stop_round(history, "r", "m").first()["STOP_ROUND"] == 5
    assert stop_round(metrics) == 5
    net = spark.createDataFrame([(1, 0.5)], "SK_ID_CURR long, TARGET double")
    trees = spark.createDataFrame([(1, 0.25)], "SK_ID_CURR long, TARGET double")
    assert blend(net.select("SK_ID_CURR"), net, trees).first()["TARGET"] == pytest.approx(0.3)
