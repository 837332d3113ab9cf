"""Encoding, alignment and fitted preparation against plain-Python versions."""

import pytest

from loanlens import jobs
from loanlens.plans.preparation import FittedPreparation, fit_preparation, one_hot_indicators
from loanlens.sources.tables import Tables


def _levels(df, col):
    return sorted({r[col] for r in df.select(col).collect()} - {None})


def test_binary_columns_and_codes(spark, odd):
    t = Tables(spark, odd)
    train = t.application_train
    codes = jobs.binary_encode(spark, odd)
    binary = {r["COLUMN_NAME"] for r in codes.select("COLUMN_NAME").distinct().collect()}
    strings = [f.name for f in train.schema.fields if f.dataType.simpleString() == "string"]
    expected = {c for c in strings
                if train.where(f"`{c}` IS NULL").count() == 0 and train.select(c).distinct().count() <= 2}
    assert binary == expected
    for c in binary:
        order = _levels(train, c)
        values = {r["SK_ID_CURR"]: r[c] for r in train.select("SK_ID_CURR", c).collect()}
        got = {r["SK_ID_CURR"]: r["CODE"] for r in codes.where(f"COLUMN_NAME = '{c}'").collect()}
        assert all(got[k] == order.index(v) for k, v in values.items())


def test_one_hot_uses_each_tables_own_levels(spark, odd):
    t = Tables(spark, odd)
    ind = one_hot_indicators(t.application_train, t.application_test)
    got = {r["FEATURE"] for r in ind.where("SPLIT = 'test'").select("FEATURE").distinct().collect()}
    want = {f"OCCUPATION_TYPE_{v}" for v in _levels(t.application_test, "OCCUPATION_TYPE")}
    assert {g for g in got if g.startswith("OCCUPATION_TYPE_")} == want
    per_row = ind.where("FEATURE LIKE 'OCCUPATION_TYPE_%'").groupBy("SK_ID_CURR").sum("VALUE").collect()
    assert max(r[1] for r in per_row) <= 1


def test_unseen_binary_value_fails(spark):
    train = spark.createDataFrame([(1, 0, "Y"), (2, 1, "N")], "SK_ID_CURR long, TARGET long, C string")
    test = spark.createDataFrame([(3, "maybe")], "SK_ID_CURR long, C string")
    with pytest.raises(Exception, match="not seen in training"):
        fit_preparation(train, test).transform(test).collect()


def test_test_rows_never_change_fitted_statistics(spark, sf001):
    t = Tables(spark, sf001)
    train, test = t.application_train, t.application_test
    base = fit_preparation(train, test)
    shifted = test.withColumn("AMT_CREDIT", test["AMT_CREDIT"] * 1000)
    again = fit_preparation(train, shifted)
    assert base.medians == again.medians and base.lows == again.lows and base.highs == again.highs


def test_fitted_preparation_round_trips(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    prep = fit_preparation(t.application_train, t.application_test)
    prep.save(spark, str(tmp_path / "prep"))
    loaded = FittedPreparation.load(spark, str(tmp_path / "prep"))
    assert loaded.feature_table().collect() == prep.feature_table().collect()
    a = {r["SK_ID_CURR"]: (r["features"], r["places"]) for r in prep.transform(t.application_test).collect()}
    b = {r["SK_ID_CURR"]: (r["features"], r["places"]) for r in loaded.transform(t.application_test).collect()}
    assert a == b


def test_model_ready_dataset_shape(spark, sf001):
    long_df = jobs.model_ready_dataset(spark, sf001)
    t = Tables(spark, sf001)
    n_apps = t.application_train.count() + t.application_test.count()
    features = long_df.select("FEATURE").distinct().count()
    assert long_df.count() == n_apps * features
    assert long_df.where("VALUE IS NULL").count() == 0
    assert long_df.select("SK_ID_CURR", "FEATURE").distinct().count() == long_df.count()
