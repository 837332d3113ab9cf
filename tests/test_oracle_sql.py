"""Each job against its equivalent SQL in DuckDB, on the regular and the odd (nulls, repeats) tables."""

import pytest

from loanlens import jobs
from loanlens.plans import applicant, as_of, bureau, card, instalments, pos, preparation, profiling, repayment
from tests.conftest import assert_matches_sql

CASES = [
    ("bureau_features", bureau.BUREAU_FEATURES_SQL),
    ("bureau_loans_per_type", bureau.BUREAU_LOANS_PER_TYPE_SQL),
    ("bureau_active_pct", bureau.BUREAU_ACTIVE_PCT_SQL),
    ("bureau_mean_gap", bureau.BUREAU_MEAN_GAP_SQL),
    ("bureau_unexpired_pct", bureau.BUREAU_UNEXPIRED_PCT_SQL),
    ("bureau_debt_credit_ratio", bureau.BUREAU_DEBT_CREDIT_RATIO_SQL),
    ("bureau_overdue_debt_ratio", bureau.BUREAU_OVERDUE_DEBT_RATIO_SQL),
    ("bureau_mean_prolongations", bureau.BUREAU_MEAN_PROLONGATIONS_SQL),
    ("bureau_latest_status", bureau.BUREAU_LATEST_STATUS_SQL),
    ("bureau_loan_gaps", bureau.BUREAU_LOAN_GAPS_SQL),
    ("first_listed_bureau_loan", bureau.FIRST_LISTED_BUREAU_LOAN_SQL),
    ("duplicate_keys", bureau.DUPLICATE_LOAN_IDS_SQL),
    ("card_features", card.CARD_FEATURES_SQL),
    ("card_instalments_per_loan", card.CARD_INSTALMENTS_PER_LOAN_SQL),
    ("card_credit_load", card.CARD_CREDIT_LOAD_SQL),
    ("card_late_months", card.CARD_LATE_MONTHS_SQL),
    ("card_mean_dpd", card.CARD_MEAN_DPD_SQL),
    ("card_missed_payment_pct", card.CARD_MISSED_PAYMENT_PCT_SQL),
    ("card_cash_ratio", card.CARD_CASH_RATIO_SQL),
    ("card_drawings_ratio", card.CARD_DRAWINGS_RATIO_SQL),
    ("pos_features", pos.POS_FEATURES_SQL),
    ("pos_record_count", pos.POS_RECORD_COUNT_SQL),
    ("pos_loan_delinquency", pos.POS_LOAN_DELINQUENCY_SQL),
    ("pos_latest_snapshot", pos.POS_LATEST_SNAPSHOT_SQL),
    ("pos_status_mix", pos.POS_STATUS_MIX_SQL),
    ("pos_delinquency_by_month", pos.POS_DELINQUENCY_BY_MONTH_SQL),
    ("instalment_features", instalments.INSTALMENT_FEATURES_SQL),
    ("instalment_latest", instalments.INSTALMENT_LATEST_SQL),
    ("instalment_shortfall", instalments.INSTALMENT_SHORTFALL_SQL),
    ("instalment_days_early", instalments.INSTALMENT_DAYS_EARLY_SQL),
    ("instalment_loan_count", instalments.INSTALMENT_LOAN_COUNT_SQL),
    ("applicant_feature_table", applicant.APPLICANT_FEATURE_TABLE_SQL),
    ("shape_audit", applicant.SHAPE_AUDIT_SQL),
    ("feature_coverage_by_source", profiling.FEATURE_COVERAGE_BY_SOURCE_SQL),
    ("train_test_feature_drift", profiling.TRAIN_TEST_FEATURE_DRIFT_SQL),
    ("default_rate_by_bureau_status", profiling.DEFAULT_RATE_BY_BUREAU_STATUS_SQL),
    ("applicant_history_counts", profiling.APPLICANT_HISTORY_COUNTS_SQL),
    ("default_rate_by_segment", profiling.DEFAULT_RATE_BY_SEGMENT_SQL),
    ("features_as_of_month", as_of.FEATURES_AS_OF_MONTH_SQL),
    ("instalment_ledger", repayment.INSTALMENT_LEDGER_SQL),
    ("arrears_spells", repayment.ARREARS_SPELLS_SQL),
    ("bureau_status_migration", repayment.BUREAU_STATUS_MIGRATION_SQL),
    ("missing_profile", profiling.MISSING_PROFILE_SQL),
    ("split_label", preparation.SPLIT_LABEL_SQL),
    ("median_impute", preparation.MEDIAN_IMPUTE_SQL),
    ("min_max_scale", preparation.MIN_MAX_SCALE_SQL),
    ("label_one_hot", preparation.LABEL_ONE_HOT_SQL),
    ("csv_extract_roundtrip", "SELECT * FROM bureau"),
    ("streaming_instalment_features", instalments.INSTALMENT_FEATURES_SQL),
    ("streaming_bureau_latest_status", bureau.BUREAU_LATEST_STATUS_SQL),
    ("streaming_card_delinquency", card.CARD_DELINQUENCY_SQL),
    ("streaming_underpayment_alerts", instalments.UNDERPAYMENT_ALERTS_SQL),
    ("streaming_pos_latest_snapshot", pos.POS_LATEST_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if not c[0].startswith("streaming_")]


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, sql)
