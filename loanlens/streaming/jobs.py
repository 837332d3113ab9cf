"""Incremental versions of the instalment, bureau-status, card and point-of-sale jobs, and payment alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.ordered import latest_rows_by_join
from loanlens.plans.bureau import _latest_status_cols
from loanlens.plans.instalments import LATEST_PAYLOAD, features_from_latest, latest_instalment_struct
from loanlens.plans.pos import pos_latest_snapshot
from loanlens.streaming.common import newest_per_key, read_log, run, start_logged


def newest_instalments(log: DataFrame) -> DataFrame:
    """Per loan, the latest payment row logged."""
    return log.groupBy("SK_ID_PREV").agg(F.max("r").alias("r"), F.max("_batch").alias("_batch"))


def instalment_features_stream(payments: DataFrame, checkpoint: str, log_path: str):
    """Per loan, keep the latest payment row (greatest number, then smallest _seq) in streaming state."""
    latest = payments.groupBy("SK_ID_PREV").agg(latest_instalment_struct().alias("r"))
    return start_logged(latest, checkpoint, log_path, combine=newest_instalments)


def instalment_features_result(spark: SparkSession, log_path: str) -> DataFrame:
    """Instalment features from the logged per-loan state; equal to the batch job over all rows seen."""
    latest = newest_instalments(read_log(spark, log_path)).select("SK_ID_PREV", F.col("r.SK_ID_CURR").alias("SK_ID_CURR"),
                          F.col("r.num").alias("LATEST_INSTALMENT_NUMBER"),
                          *[F.col(f"r.{c}").alias(c) for c in LATEST_PAYLOAD])
    return features_from_latest(latest)


def newest_statuses(log: DataFrame) -> DataFrame:
    """Per bureau loan, the newest month and the first-listed row logged."""
    return log.groupBy("SK_ID_BUREAU").agg(F.max("MONTHS_BALANCE_LATEST").alias("MONTHS_BALANCE_LATEST"),
                                           F.min("_first").alias("_first"), F.max("_batch").alias("_batch"))


def bureau_latest_status_stream(balance: DataFrame, checkpoint: str, log_path: str):
    """Per bureau loan, keep its newest month and its first-listed row (smallest _seq) in streaming state."""
    state = balance.groupBy("SK_ID_BUREAU").agg(
        F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_LATEST"),
        F.min(F.struct("_seq", "MONTHS_BALANCE", "STATUS")).alias("_first"))
    return start_logged(state, checkpoint, log_path, combine=newest_statuses)


def bureau_latest_status_result(spark: SparkSession, log_path: str) -> DataFrame:
    return newest_statuses(read_log(spark, log_path)).select(*_latest_status_cols(["SK_ID_BUREAU"]))


def newest_card_sums(log: DataFrame) -> DataFrame:
    """Per (applicant, card loan), the sums logged last."""
    return newest_per_key(log, ["SK_ID_CURR", "SK_ID_PREV"])


def card_delinquency_stream(card: DataFrame, checkpoint: str, log_path: str):
    """Per (applicant, card loan): late months (SK_DPD not 0, NULL counts) and SK_DPD sum and count."""
    state = card.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(
        F.count_if(~F.coalesce(F.col("SK_DPD") == 0, F.lit(False))).alias("late"),
        F.sum("SK_DPD").alias("dpd_sum"), F.count("SK_DPD").alias("dpd_n"))
    return start_logged(state, checkpoint, log_path, combine=newest_card_sums)


def card_delinquency_result(spark: SparkSession, log_path: str) -> DataFrame:
    return newest_card_sums(read_log(spark, log_path)).groupBy("SK_ID_CURR").agg(
        (F.sum("late") / F.count(F.lit(1))).alias("DPD_COUNT"),
        F.try_divide(F.sum("dpd_sum"), F.sum("dpd_n")).alias("AVG_DPD"))


def underpayment_alerts_stream(payments: DataFrame, checkpoint: str, out_path: str):
    """Append one alert per payment row paying less than due; the file sink writes each exactly once."""
    alerts = (payments.where(F.col("AMT_PAYMENT") < F.col("AMT_INSTALMENT"))
              .select("_seq", "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
                      (F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT")).alias("SHORTFALL")))
    return (alerts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
            .option("path", out_path).trigger(availableNow=True).start())


def newest_months(log: DataFrame) -> DataFrame:
    """The rows at each loan's newest month; no other row can last."""
    return latest_rows_by_join(log, "SK_ID_PREV", "MONTHS_BALANCE")


def pos_latest_snapshot_stream(pos: DataFrame, checkpoint: str, log_path: str):
    """Log each micro-batch's rows at their loan's newest month in that batch."""
    return start_logged(pos, checkpoint, log_path, output_mode="append", keep=newest_months, combine=newest_months)


def pos_latest_snapshot_result(spark: SparkSession, log_path: str) -> DataFrame:
    """Each loan's rows at its newest month over all batches."""
    return pos_latest_snapshot(read_log(spark, log_path))


__all__ = [
    "instalment_features_stream", "instalment_features_result", "bureau_latest_status_stream",
    "bureau_latest_status_result", "card_delinquency_stream", "card_delinquency_result",
    "underpayment_alerts_stream", "pos_latest_snapshot_stream", "pos_latest_snapshot_result", "run",
]
