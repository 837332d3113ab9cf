"""How loans were repaid over time: ledgers, runs of late months, and moves between arrears statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def instalment_ledger(payments: DataFrame) -> DataFrame:
    """Per loan and instalment number: what was due and paid, and what the loan still owes by then.

    Rows equal in all but their file position are one payment delivered twice.  The
    terms are those of the row listed first.  Only one row per instalment reaches the
    running balance of a loan.
    """
    once = payments.groupBy(*[c for c in payments.columns if c != "_seq"]).agg(F.min("_seq").alias("_seq"))
    terms = F.min(F.struct("_seq", "SK_ID_CURR", "AMT_INSTALMENT", "DAYS_INSTALMENT"))
    numbers = once.groupBy("SK_ID_PREV", "NUM_INSTALMENT_NUMBER").agg(
        terms.alias("t"), F.count("AMT_PAYMENT").alias("PAYMENTS"), F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
        F.max("DAYS_ENTRY_PAYMENT").alias("LAST_PAID_DAY"))
    so_far = Window.partitionBy("SK_ID_PREV").orderBy("NUM_INSTALMENT_NUMBER").rowsBetween(Window.unboundedPreceding, 0)
    return numbers.select(
        "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "t.SK_ID_CURR", F.col("t.AMT_INSTALMENT").alias("AMT_DUE"),
        F.col("t.DAYS_INSTALMENT").alias("DUE_DAY"), "PAYMENTS", F.round("paid", 3).alias("AMT_PAID"), "LAST_PAID_DAY",
        F.round(F.sum(F.col("t.AMT_INSTALMENT") - F.col("paid")).over(so_far), 3).alias("BALANCE"))


INSTALMENT_LEDGER_SQL = """
WITH once AS (SELECT * EXCLUDE (_seq), min(_seq) AS _seq FROM installments_payments GROUP BY ALL),
numbers AS (
  SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, arg_min(SK_ID_CURR, _seq) AS SK_ID_CURR, arg_min(AMT_INSTALMENT, _seq) AS AMT_DUE,
    arg_min(DAYS_INSTALMENT, _seq) AS DUE_DAY, count(AMT_PAYMENT) AS PAYMENTS, coalesce(sum(AMT_PAYMENT), 0.0) AS paid,
    max(DAYS_ENTRY_PAYMENT) AS LAST_PAID_DAY
  FROM once GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER)
SELECT * EXCLUDE (paid), round(paid, 3) AS AMT_PAID,
  round(sum(AMT_DUE - paid) OVER (PARTITION BY SK_ID_PREV ORDER BY NUM_INSTALMENT_NUMBER), 3) AS BALANCE
FROM numbers
"""


def arrears_spells(pos: DataFrame, card: DataFrame) -> DataFrame:
    """Every unbroken run of late months of each loan: when, how long, how bad, and whether the loan recovered.

    A month is late if any of its rows has days past due other than 0, or unknown.
    A month without rows ends a run; the loan recovered if the next month has rows.
    """
    rows = [df.select(F.lit(source).alias("SOURCE"), "SK_ID_PREV", F.col("MONTHS_BALANCE").alias("MONTH"), "SK_DPD")
            for source, df in (("pos", pos), ("card", card))]
    months = rows[0].unionByName(rows[1]).groupBy("SOURCE", "SK_ID_PREV", "MONTH").agg(
        F.bool_or(F.coalesce(F.col("SK_DPD") != 0, F.lit(True))).alias("late"), F.max("SK_DPD").alias("peak"))
    loan = Window.partitionBy("SOURCE", "SK_ID_PREV")
    months = months.withColumn("next", F.lead("MONTH").over(loan.orderBy("MONTH"))).where("late")
    runs = months.withColumn("run", F.col("MONTH") - F.row_number().over(loan.orderBy("MONTH"))).groupBy("SOURCE", "SK_ID_PREV", "run").agg(
        F.min("MONTH").alias("START_MONTH"), F.max("MONTH").alias("END_MONTH"), F.count("*").alias("MONTHS"),
        F.max("peak").alias("PEAK_DPD"), F.max_by("next", "MONTH").alias("next"))
    place = F.row_number().over(loan.orderBy(F.desc("MONTHS"), "START_MONTH"))
    return runs.select("SOURCE", "SK_ID_PREV", "START_MONTH", "END_MONTH", "MONTHS", "PEAK_DPD",
                       F.coalesce(F.col("next") == F.col("END_MONTH") + 1, F.lit(False)).alias("RECOVERED"), (place == 1).alias("IS_LONGEST"))


ARREARS_SPELLS_SQL = """
WITH months AS (
  SELECT SOURCE, SK_ID_PREV, MONTHS_BALANCE AS m, bool_or(SK_DPD IS DISTINCT FROM 0) AS late, max(SK_DPD) AS peak
  FROM (SELECT 'pos' AS SOURCE, SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance
        UNION ALL SELECT 'card', SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance)
  GROUP BY ALL),
starts AS (
  SELECT a.SOURCE, a.SK_ID_PREV, a.m AS START_MONTH,
    (SELECT min(e.m) FROM months e WHERE e.SOURCE = a.SOURCE AND e.SK_ID_PREV = a.SK_ID_PREV AND e.late AND e.m >= a.m AND NOT EXISTS (
       SELECT 1 FROM months n WHERE n.SOURCE = e.SOURCE AND n.SK_ID_PREV = e.SK_ID_PREV AND n.late AND n.m = e.m + 1)) AS END_MONTH
  FROM months a WHERE a.late AND NOT EXISTS (
    SELECT 1 FROM months b WHERE b.SOURCE = a.SOURCE AND b.SK_ID_PREV = a.SK_ID_PREV AND b.late AND b.m = a.m - 1)),
spells AS (
  SELECT s.*, END_MONTH - START_MONTH + 1 AS MONTHS,
    (SELECT max(peak) FROM months p WHERE p.SOURCE = s.SOURCE AND p.SK_ID_PREV = s.SK_ID_PREV AND p.m BETWEEN START_MONTH AND END_MONTH) AS PEAK_DPD,
    EXISTS (SELECT 1 FROM months n WHERE n.SOURCE = s.SOURCE AND n.SK_ID_PREV = s.SK_ID_PREV AND n.m = END_MONTH + 1) AS RECOVERED
  FROM starts s)
SELECT *, row_number() OVER (PARTITION BY SOURCE, SK_ID_PREV ORDER BY MONTHS DESC, START_MONTH) = 1 AS IS_LONGEST FROM spells
"""


def bureau_status_migration(balance: DataFrame) -> DataFrame:
    """How often reported loans go from each status to each other one from a month to the next."""
    months = balance.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.min(F.struct("_seq", "STATUS"))["STATUS"].alias("FROM_STATUS"))
    loan = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = months.select("FROM_STATUS", F.lead("FROM_STATUS").over(loan).alias("TO_STATUS"),
                          (F.lead("MONTHS_BALANCE").over(loan) == F.col("MONTHS_BALANCE") + 1).alias("is_next"))
    counts = moves.where("is_next").groupBy("FROM_STATUS", "TO_STATUS").agg(F.count("*").alias("MOVES"))
    return counts.withColumn("SHARE", F.col("MOVES") / F.sum("MOVES").over(Window.partitionBy("FROM_STATUS")))


BUREAU_STATUS_MIGRATION_SQL = """
WITH months AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE AS m, STATUS FROM bureau_balance
  QUALIFY row_number() OVER (PARTITION BY SK_ID_BUREAU, MONTHS_BALANCE ORDER BY _seq) = 1)
SELECT a.STATUS AS FROM_STATUS, b.STATUS AS TO_STATUS, count(*) AS MOVES,
  count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS SHARE
FROM months a JOIN months b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.m = a.m + 1
GROUP BY a.STATUS, b.STATUS
"""
