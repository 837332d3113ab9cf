"""Instalment-payment features.

A loan's latest row is, among its rows with the greatest
NUM_INSTALMENT_NUMBER, the one listed first (smallest ``_seq``); split payments
are not summed.  The pick is ``max(struct(number, -_seq, ...))``, an aggregate
that combines map-side, so no loan or applicant is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_PAYLOAD = ("NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT",
                  "AMT_PAYMENT")

MEAN_SOURCES = ("NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT",
                "AMT_PAYMENT", "LATEST_INSTALMENT_NUMBER", "DIFF_AMT_INSTALLMENT_PAYMENT",
                "DIFF_DAYS_INSTALLMENT_PAYMENT")

INSTALMENT_FEATURES = ("PREV_COUNT", *[f"{c}_MEAN" for c in MEAN_SOURCES])


def latest_instalment_struct():
    """Aggregate picking a loan's latest payment row as a struct; re-applying it to its own output is a no-op."""
    return F.max(F.struct(F.col("NUM_INSTALMENT_NUMBER").alias("num"), (-F.col("_seq")).alias("neg_seq"),
                          F.col("SK_ID_CURR"), *[F.col(c) for c in LATEST_PAYLOAD]))


def instalment_latest(inst: DataFrame) -> DataFrame:
    """One row per loan: its payment row at the greatest instalment number, first in file order on ties.

    A loan is an SK_ID_PREV; SK_ID_CURR is taken from the picked row.
    """
    picked = (inst.where(F.col("NUM_INSTALMENT_NUMBER").isNotNull())
              .groupBy("SK_ID_PREV").agg(latest_instalment_struct().alias("r")))
    return picked.select("SK_ID_PREV", F.col("r.SK_ID_CURR").alias("SK_ID_CURR"), F.col("r.num").cast("long").alias("LATEST_INSTALMENT_NUMBER"),
                         *[F.col(f"r.{c}").alias(c) for c in LATEST_PAYLOAD])


def with_payment_gaps(latest: DataFrame) -> DataFrame:
    """Add the shortfall (positive = underpaid) and the days paid early (negative = late)."""
    return latest.withColumns({
        "DIFF_AMT_INSTALLMENT_PAYMENT": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "DIFF_DAYS_INSTALLMENT_PAYMENT": F.col("DAYS_INSTALMENT") - F.col("DAYS_ENTRY_PAYMENT"),
    })


def instalment_shortfall(inst: DataFrame) -> DataFrame:
    """Per loan, AMT_INSTALMENT - AMT_PAYMENT of its latest row."""
    return with_payment_gaps(instalment_latest(inst)).select("SK_ID_PREV", "SK_ID_CURR",
                                                             "DIFF_AMT_INSTALLMENT_PAYMENT")


def instalment_days_early(inst: DataFrame) -> DataFrame:
    """Per loan, DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT of its latest row."""
    return with_payment_gaps(instalment_latest(inst)).select("SK_ID_PREV", "SK_ID_CURR",
                                                             "DIFF_DAYS_INSTALLMENT_PAYMENT")


def features_from_latest(latest: DataFrame) -> DataFrame:
    """Roll per-loan latest rows up to the nine applicant features; a mean over only NULLs is 0."""
    rows = with_payment_gaps(latest)
    return rows.groupBy("SK_ID_CURR").agg(
        F.count("SK_ID_PREV").alias("PREV_COUNT"),
        *[F.coalesce(F.avg(c).cast("double"), F.lit(0.0)).alias(f"{c}_MEAN") for c in MEAN_SOURCES],
    )


def instalment_features(inst: DataFrame) -> DataFrame:
    """Nine instalment features per SK_ID_CURR in ``installments_payments``."""
    return features_from_latest(instalment_latest(inst))


def instalment_loan_count(inst: DataFrame) -> DataFrame:
    """Per applicant, the number of distinct earlier loans with instalment rows."""
    return inst.groupBy("SK_ID_CURR").agg(F.count_distinct("SK_ID_PREV").alias("PREV_COUNT"))


# Equivalent SQL (DuckDB) for the instalment jobs.
INSTALMENT_LATEST_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER AS LATEST_INSTALMENT_NUMBER, NUM_INSTALMENT_VERSION,
  DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT
FROM (SELECT *, row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY NUM_INSTALMENT_NUMBER DESC, _seq) AS rn
      FROM installments_payments) t
WHERE rn = 1
"""

INSTALMENT_SHORTFALL_SQL = ("SELECT SK_ID_PREV, SK_ID_CURR, AMT_INSTALMENT - AMT_PAYMENT AS DIFF_AMT_INSTALLMENT_PAYMENT"
                            " FROM (" + INSTALMENT_LATEST_SQL + ") l")

INSTALMENT_DAYS_EARLY_SQL = ("SELECT SK_ID_PREV, SK_ID_CURR, DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT"
                             " AS DIFF_DAYS_INSTALLMENT_PAYMENT FROM (" + INSTALMENT_LATEST_SQL + ") l")

INSTALMENT_FEATURES_SQL = """
SELECT SK_ID_CURR, count(SK_ID_PREV) AS PREV_COUNT,
  coalesce(avg(NUM_INSTALMENT_VERSION), 0.0) AS NUM_INSTALMENT_VERSION_MEAN,
  coalesce(avg(DAYS_INSTALMENT), 0.0) AS DAYS_INSTALMENT_MEAN,
  coalesce(avg(DAYS_ENTRY_PAYMENT), 0.0) AS DAYS_ENTRY_PAYMENT_MEAN,
  coalesce(avg(AMT_INSTALMENT), 0.0) AS AMT_INSTALMENT_MEAN,
  coalesce(avg(AMT_PAYMENT), 0.0) AS AMT_PAYMENT_MEAN,
  coalesce(avg(LATEST_INSTALMENT_NUMBER), 0.0) AS LATEST_INSTALMENT_NUMBER_MEAN,
  coalesce(avg(AMT_INSTALMENT - AMT_PAYMENT), 0.0) AS DIFF_AMT_INSTALLMENT_PAYMENT_MEAN,
  coalesce(avg(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT), 0.0) AS DIFF_DAYS_INSTALLMENT_PAYMENT_MEAN
FROM (""" + INSTALMENT_LATEST_SQL + """) l
GROUP BY SK_ID_CURR
"""

INSTALMENT_LOAN_COUNT_SQL = """
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS PREV_COUNT FROM installments_payments GROUP BY SK_ID_CURR
"""

UNDERPAYMENT_ALERTS_SQL = """
SELECT _seq, SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, AMT_INSTALMENT - AMT_PAYMENT AS SHORTFALL
FROM installments_payments WHERE AMT_PAYMENT < AMT_INSTALMENT
"""
