"""Runnable jobs: each takes a session and the folder holding the seven input tables.

Every function reads whole tables from ``data_dir`` (``<name>.parquet``) and
returns a lazy DataFrame; jobs that train models or write extracts store their
outputs in a fresh folder under the session's shared work root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.modeling import models, sampling
from loanlens.modeling.network import Network
from loanlens.modeling.rounds import history_frame, run_balanced_rounds
from loanlens.plans import (applicant, as_of, bureau, card, comparable, cross_validation, instalments, model_review, pos, preparation,
                            profiling, quarantine, repayment, scoring)
from loanlens.session import new_run_dir
from loanlens.sources import csv as csv_io
from loanlens.sources.schemas import BUREAU
from loanlens.sources.tables import Tables
from loanlens.streaming import jobs as streams
from loanlens.streaming.common import run, stream_table

SEED = 7


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Bureau

def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return bureau.bureau_features(t.bureau, t.bureau_balance)


def _bureau_feature(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    return bureau.bureau_applicant_stats(_t(spark, data_dir).bureau).select("SK_ID_CURR", feature)


def bureau_loans_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "AVERAGE_LOAN_TYPE")


def bureau_active_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "ACTIVE_LOANS_PERCENTAGE")


def bureau_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "DAYS_DIFF_MEAN")


def bureau_unexpired_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "CREDIT_ENDDATE_PERCENTAGE")


def bureau_debt_credit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "DEBT_CREDIT_RATIO")


def bureau_overdue_debt_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "OVERDUE_DEBT_RATIO")


def bureau_mean_prolongations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bureau_feature(spark, data_dir, "AVG_CREDITDAYS_PROLONGED")


def bureau_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau.bureau_latest_status(_t(spark, data_dir).bureau_balance)


def bureau_loan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau.bureau_loan_gaps(_t(spark, data_dir).bureau)


def first_listed_bureau_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau.first_listed_bureau_loan(_t(spark, data_dir).bureau)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau.duplicate_loan_ids(_t(spark, data_dir).bureau)


# Cards

def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return card.card_features(_t(spark, data_dir).credit_card_balance)


def _card_feature(spark: SparkSession, data_dir: str, feature: str) -> DataFrame:
    return card.card_applicant_stats(_t(spark, data_dir).credit_card_balance).select("SK_ID_CURR", feature)


def card_instalments_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "INSTALLMENTS_PER_LOAN")


def card_credit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "CREDIT_LOAD")


def card_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "DPD_COUNT")


def card_mean_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "AVG_DPD")


def card_missed_payment_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "PERCENTAGE_MISSED_PAYMENTS")


def card_cash_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "CASH_CARD_RATIO")


def card_drawings_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _card_feature(spark, data_dir, "DRAWINGS_RATIO")


# Point of sale

def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pos_features(_t(spark, data_dir).pos_cash_balance)


def pos_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pos_record_count(_t(spark, data_dir).pos_cash_balance)


def pos_loan_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pos_loan_delinquency(_t(spark, data_dir).pos_cash_balance)


def pos_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pos_latest_snapshot(_t(spark, data_dir).pos_cash_balance)


def pos_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pos_status_mix(_t(spark, data_dir).pos_cash_balance)


def pos_delinquency_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.pos_delinquency_by_month(_t(spark, data_dir).pos_cash_balance)


# Instalments

def instalment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalments.instalment_features(_t(spark, data_dir).installments_payments)


def instalment_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalments.instalment_latest(_t(spark, data_dir).installments_payments)


def instalment_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalments.instalment_shortfall(_t(spark, data_dir).installments_payments)


def instalment_days_early(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalments.instalment_days_early(_t(spark, data_dir).installments_payments)


def instalment_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalments.instalment_loan_count(_t(spark, data_dir).installments_payments)


# Applicant table and profiles

def applicant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicant.applicant_feature_table(_t(spark, data_dir))


def shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return applicant.shape_audit(_t(spark, data_dir))


def feature_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.feature_coverage_by_source(_t(spark, data_dir))


def train_test_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.train_test_feature_drift(_t(spark, data_dir))


def default_rate_by_bureau_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.default_rate_by_bureau_status(_t(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.default_rate_by_segment(_t(spark, data_dir).application_train)


def features_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return as_of.features_as_of_month(t.pos_cash_balance, t.credit_card_balance, t.installments_payments)


def instalment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.instalment_ledger(_t(spark, data_dir).installments_payments)


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return repayment.arrears_spells(t.pos_cash_balance, t.credit_card_balance)


def bureau_status_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.bureau_status_migration(_t(spark, data_dir).bureau_balance)


def applicant_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.applicant_history_counts(_t(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_profile(_t(spark, data_dir))


def history_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report, written to the run folder and returned as stored."""
    report = profiling.history_input_validation(_t(spark, data_dir))
    path = f"{new_run_dir(spark, 'validation')}/report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was set aside while cleaning the history tables; clean tables and set-aside rows are in the run folder."""
    return quarantine.history_quarantine(_t(spark, data_dir), new_run_dir(spark, "quarantine"))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_ids(_t(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_feature_quantiles(_t(spark, data_dir))


# Encoding and preparation of application columns

def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preparation.binary_codes(t.application_train, t.application_test)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preparation.one_hot_indicators(t.application_train, t.application_test)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preparation.aligned_columns(spark, t.application_train, t.application_test)


def split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.label_and_features(_t(spark, data_dir).application_train)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preparation.imputed_values(t.application_train, t.application_test)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preparation.imputed_values(t.application_train, t.application_test, approximate=True)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return preparation.min_max_scaled(t.application_train, t.application_test)


def model_ready_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    m = scoring.model_ready_matrices(spark, _t(spark, data_dir), new_run_dir(spark, "model-ready"))
    return m.long()


# Sampling

def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.holdout_split(_t(spark, data_dir).application_train.select("SK_ID_CURR"), SEED)


def label_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _t(spark, data_dir).application_train
    return sampling.label_one_hot(train.select("SK_ID_CURR", "TARGET")).select("SK_ID_CURR", "LABEL_VECTOR")


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _t(spark, data_dir).application_train.select("SK_ID_CURR", "TARGET")
    return sampling.undersample(train, SEED)


# Models on application columns

def _numeric_rows(spark: SparkSession, data_dir: str, scaled: bool) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Fit, holdout and test rows of the numeric application columns, imputed (and optionally scaled)."""
    t = _t(spark, data_dir)
    cols = ["SK_ID_CURR", "TARGET", *preparation.APPLICATION_NUMERIC]
    train = t.application_train.select(*cols)
    test = t.application_test.select(*[c for c in cols if c != "TARGET"])
    prep = preparation.fit_preparation(train)
    if not scaled:
        prep.lows = {n: 0.0 for n in prep.lows}
        prep.highs = {n: 1.0 for n in prep.highs}
    rows = models.as_training_rows(prep.transform(sampling.holdout_split(train, SEED, name="PART"),
                                                  ("SK_ID_CURR", "TARGET", "PART")))
    test_rows = models.as_training_rows(prep.transform(test, ("SK_ID_CURR",)))
    return (rows.where(F.col("PART") == "fit"), rows.where(F.col("PART") == "holdout"), test_rows,
            prep.width)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, hold, _, _ = _numeric_rows(spark, data_dir, scaled=False)
    model = models.train_boosted_trees(fit, SEED)
    return models.class_probability(model, hold, ["SK_ID_CURR", "TARGET"]).select("SK_ID_CURR", "TARGET",
                                                                                  "PROBABILITY")


def class_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, _, test_rows, _ = _numeric_rows(spark, data_dir, scaled=False)
    model = models.train_boosted_trees(fit, SEED)
    path = f"{new_run_dir(spark, 'trees')}/model"
    model.save(path)
    reloaded = type(model).load(path)
    return models.class_probability(reloaded, test_rows, ["SK_ID_CURR"])


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, hold, _, width = _numeric_rows(spark, data_dir, scaled=True)
    model = models.train_network(fit, Network.new(width, (), models.NETWORK_HIDDEN, SEED), SEED, passes=20)
    return models.class_probability(model, hold, ["SK_ID_CURR", "TARGET"]).select("SK_ID_CURR", "TARGET",
                                                                                  "PROBABILITY")


def balanced_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, hold, _, width = _numeric_rows(spark, data_dir, scaled=True)
    run_dir = new_run_dir(spark, "rounds")
    result = run_balanced_rounds(spark, fit, hold, SEED, Network.new(width, (), models.NETWORK_HIDDEN, SEED), run_dir)
    path = f"{run_dir}/history"
    history_frame(spark, result.history).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


# Scoring from the applicant feature table

def _matrices(spark: SparkSession, data_dir: str, purpose: str):
    run_dir = new_run_dir(spark, purpose)
    return run_dir, scoring.model_ready_matrices(spark, _t(spark, data_dir), run_dir)


def boosted_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir, m = _matrices(spark, data_dir, "tree-scoring")
    return scoring.boosted_tree_scoring(spark, m, run_dir, SEED)


def balanced_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir, m = _matrices(spark, data_dir, "network-scoring")
    return scoring.balanced_network_scoring(spark, m, run_dir, SEED)


def blended_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir, m = _matrices(spark, data_dir, "submission")
    network, trees = scoring.both_models_scoring(spark, m, run_dir, SEED)
    test_ids = _t(spark, data_dir).application_test.select("SK_ID_CURR")
    return scoring.blended_submission(spark, test_ids, network, trees, f"{run_dir}/submission")


def applicant_default_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.applicant_default_scoring(spark, _t(spark, data_dir), new_run_dir(spark, "default-scoring"), SEED)


# Reviews of the fitted models

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir, m = _matrices(spark, data_dir, "importance")
    scoring.boosted_tree_scoring(spark, m, run_dir, SEED)
    return model_review.feature_importance(spark, _t(spark, data_dir), m, run_dir)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir, m = _matrices(spark, data_dir, "round-curve")
    scoring.boosted_tree_scoring(spark, m, run_dir, SEED)
    return model_review.boosting_round_curve(spark, m, run_dir, SEED)


def _both_models(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    """Holdout scores of the network and the trees, both fitted anew."""
    run_dir, m = _matrices(spark, data_dir, purpose)
    scoring.both_models_scoring(spark, m, run_dir, SEED)
    return model_review.holdout_scores(spark, m, run_dir, SEED)


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_review.blend_weight_sweep(_both_models(spark, data_dir, "weight-sweep"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _both_models(spark, data_dir, "calibration")
    return model_review.score_calibration(scores, new_run_dir(spark, "calibration-ranks"))


def holdout_auc_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_review.holdout_auc_range(_both_models(spark, data_dir, "auc-range"))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir, m = _matrices(spark, data_dir, "out-of-fold")
    return cross_validation.out_of_fold_scores(spark, m, run_dir, SEED)


def comparable_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return comparable.comparable_applicants(t.application_train, t.application_test)


# Extracts

def csv_extract_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    path = f"{new_run_dir(spark, 'csv')}/bureau"
    return csv_io.csv_roundtrip(t.bureau.select(*BUREAU.fieldNames()), path, BUREAU)


# Streaming

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, purpose)
    return f"{run_dir}/checkpoint", f"{run_dir}/log"


def streaming_instalment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, log = _stream_dirs(spark, "stream-instalments")
    source = streams_source(spark, data_dir, "installments_payments")
    run(streams.instalment_features_stream(source, checkpoint, log))
    return streams.instalment_features_result(spark, log)


def streaming_bureau_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, log = _stream_dirs(spark, "stream-bureau-status")
    run(streams.bureau_latest_status_stream(streams_source(spark, data_dir, "bureau_balance"), checkpoint, log))
    return streams.bureau_latest_status_result(spark, log)


def streaming_card_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, log = _stream_dirs(spark, "stream-card")
    run(streams.card_delinquency_stream(streams_source(spark, data_dir, "credit_card_balance"), checkpoint, log))
    return streams.card_delinquency_result(spark, log)


def streaming_underpayment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, out = _stream_dirs(spark, "stream-alerts")
    run(streams.underpayment_alerts_stream(streams_source(spark, data_dir, "installments_payments"), checkpoint, out))
    return spark.read.parquet(out)


def streaming_pos_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint, log = _stream_dirs(spark, "stream-pos")
    run(streams.pos_latest_snapshot_stream(streams_source(spark, data_dir, "pos_cash_balance"), checkpoint, log))
    return streams.pos_latest_snapshot_result(spark, log)


def streams_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A history table read as a stream (every file of the table becomes input)."""
    return stream_table(spark, _table_path(data_dir, name), name)


def saved_network_scores(spark: SparkSession, data_dir: str, models_root: str, mode: str = "score",
                         max_rounds: int = 100) -> DataFrame:
    """Score the test applicants with the newest network saved under ``models_root``.

    With mode "continue" its training goes on first, for up to ``max_rounds``
    rounds, and the result is saved beside it.
    """
    run_dir = new_run_dir(spark, "saved-network")
    train, test = scoring.write_feature_tables(spark, _t(spark, data_dir), run_dir)
    return scoring.resume_network(spark, train, test, models_root, run_dir, SEED, mode, max_rounds)
