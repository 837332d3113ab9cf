import pytest

from loanlens.plans.feature_store import InstalmentFeatureStore
from loanlens.plans.instalments import instalment_features
from loanlens.sources.tables import Tables
from tests.conftest import rows_of


def test_merge_writes_only_the_buckets_it_touches(spark, sf001, tmp_path):
    payments = Tables(spark, sf001).installments_payments
    store = InstalmentFeatureStore(spark, str(tmp_path), buckets=16)
    late = payments.where("SK_ID_CURR = 100005")
    store.write_initial(payments.join(late.select("_seq"), "_seq", "left_anti"))
    before = {t: store.bucket_folders(t) for t in store.KEYS}
    merged = store.merge(late)
    assert [*map(pytest.approx, rows_of(merged, digits=9))] == rows_of(instalment_features(payments), digits=9)
    for table, folders in before.items():
        changed = {b for b, folder in store.bucket_folders(table).items() if folder != folders.get(b)}
        assert changed == store.buckets_of(late, table) and len(changed) < 16
    assert rows_of(store.merge(late)) == rows_of(merged)


def test_loan_that_moves_to_another_applicant(spark, tmp_path):
    """Loan 7 is first filed under applicant 1; a later instalment of it comes under applicant 2."""
    schema = ("_seq long, SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER long, "
              "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    first = spark.createDataFrame([(1, 7, 1, 1.0, 1, -30.0, -30.0, 10.0, 10.0)], schema)
    late = spark.createDataFrame([(2, 7, 2, 1.0, 2, -10.0, -9.0, 10.0, 8.0)], schema)
    store = InstalmentFeatureStore(spark, str(tmp_path))
    store.write_initial(first)
    assert rows_of(store.merge(late)) == rows_of(instalment_features(first.union(late)))
