"""History features as they stood at earlier months, for training without knowledge from later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.plans.card import CARD_FEATURES_SQL, card_features
from loanlens.plans.instalments import INSTALMENT_FEATURES_SQL, LATEST_PAYLOAD, instalment_features, latest_instalment_struct
from loanlens.plans.pos import POS_FEATURES_SQL, features_from_sums, loan_month_sums

#: Months from the application.
CUTOFFS = (0, -6, -12, -24)
DAYS_PER_MONTH = 30


def known_at(rows: DataFrame, cutoffs: tuple[int, ...], known: Column) -> DataFrame:
    """Copy each row to the cut-offs at which ``known`` holds; ids are paired with the cut-off, so every copy counts apart."""
    dated = rows.withColumn("CUTOFF", F.explode(F.array(*(F.lit(c).cast("long") for c in cutoffs)))).where(known)
    return dated.withColumns({c: F.when(F.col(c).isNotNull(), F.struct("CUTOFF", F.col(c).alias("id"))) for c in ("SK_ID_CURR", "SK_ID_PREV")})


def first_cutoff(cutoffs: tuple[int, ...], time: str, per_month: int = 1) -> Column:
    """The earliest cut-off not before the row's ``time``, NULL if there is none."""
    return F.array_min(F.array(*(F.when(F.col(time) <= c * per_month, F.lit(c)) for c in cutoffs)))


def latest_payments(payments: DataFrame, cutoffs: tuple[int, ...]) -> DataFrame:
    """The payment rows that can be their loan's latest at a cut-off: of those due since the cut-off before, one per loan."""
    dated = payments.withColumn("_known", first_cutoff(cutoffs, "DAYS_INSTALMENT", DAYS_PER_MONTH)).where("_known is not null")
    picked = dated.groupBy("SK_ID_PREV", "_known").agg(latest_instalment_struct().alias("r"))
    return picked.select("SK_ID_PREV", "r.SK_ID_CURR", F.col("r.num").alias("NUM_INSTALMENT_NUMBER"), (-F.col("r.neg_seq")).alias("_seq"),
                         *[f"r.{c}" for c in LATEST_PAYLOAD])


def months_to_copy(months: DataFrame, cutoffs: tuple[int, ...]) -> DataFrame:
    """Fewer sums of a loan, for the same features at every cut-off, from what ``loan_month_sums`` gives.

    Of the months between two cut-offs only the last can be a loan's latest. The others
    only add to totals, so an applicant's sums of them are merged, under the first of these months.
    """
    keys = ["SK_ID_PREV", "_known", "MONTHS_BALANCE", "SK_ID_CURR", "NAME_CONTRACT_STATUS"]
    dated = months.withColumn("_known", first_cutoff(cutoffs, "MONTHS_BALANCE")).where("_known is not null and SK_ID_PREV is not null")
    between = Window.partitionBy("SK_ID_PREV", "_known")
    placed = dated.withColumns({"_first": F.min("MONTHS_BALANCE").over(between), "_last": F.max("MONTHS_BALANCE").over(between)})
    merged = placed.withColumns({"MONTHS_BALANCE": F.expr("if(MONTHS_BALANCE = _last, MONTHS_BALANCE, _first)"),
                                 "NAME_CONTRACT_STATUS": F.expr("if(MONTHS_BALANCE = _last, NAME_CONTRACT_STATUS, null)")})
    return merged.groupBy(*keys).agg(*((F.max if c.endswith("_max") else F.sum)(c).alias(c) for c in months.columns if c not in keys)).drop("_known")


def features_as_of_month(pos: DataFrame, card: DataFrame, payments: DataFrame, cutoffs: tuple[int, ...] = CUTOFFS) -> DataFrame:
    """Point-of-sale, card and instalment features per applicant and cut-off with any known row.

    Each history is read once for all cut-offs.  What is no loan's latest at any of them
    is summed up or left out before rows are copied to the cut-offs.  A payment made after
    a cut-off leaves its instalment known but unpaid there.
    """
    month_known = F.col("MONTHS_BALANCE") <= F.col("CUTOFF")
    day = DAYS_PER_MONTH * F.col("CUTOFF")
    instalments = known_at(latest_payments(payments, cutoffs), cutoffs, F.col("DAYS_INSTALMENT") <= day)
    later = F.coalesce(F.col("DAYS_ENTRY_PAYMENT") > day, F.lit(False))
    instalments = instalments.withColumn("AMT_PAYMENT", F.when(~later, F.col("AMT_PAYMENT"))).withColumn(
        "DAYS_ENTRY_PAYMENT", F.when(~later, F.col("DAYS_ENTRY_PAYMENT")))
    found = features_from_sums(known_at(months_to_copy(loan_month_sums(pos), cutoffs), cutoffs, month_known)).withColumnRenamed("PREV_COUNT", "PREV_COUNT_x")
    found = found.join(card_features(known_at(card, cutoffs, month_known)), "SK_ID_CURR", "full")
    found = found.join(instalment_features(instalments).withColumnRenamed("PREV_COUNT", "PREV_COUNT_y"), "SK_ID_CURR", "full")
    return found.select(F.col("SK_ID_CURR.id").alias("SK_ID_CURR"), F.col("SK_ID_CURR.CUTOFF").alias("CUTOFF"),
                        *[c for c in found.columns if c != "SK_ID_CURR"])


def _as_of_sql(cutoff: int) -> str:
    """The features at one cut-off: the SQL of each history over tables cut down to what was known."""
    known = f"SELECT * FROM main.{{}} WHERE MONTHS_BALANCE <= {cutoff}"
    paid = f"coalesce(DAYS_ENTRY_PAYMENT > {cutoff * DAYS_PER_MONTH}, false)"
    return f"""
SELECT coalesce(p.SK_ID_CURR, c.SK_ID_CURR, i.SK_ID_CURR) AS SK_ID_CURR, CAST({cutoff} AS BIGINT) AS CUTOFF,
  p.PREV_COUNT AS PREV_COUNT_x, p.* EXCLUDE (SK_ID_CURR, PREV_COUNT), c.* EXCLUDE (SK_ID_CURR),
  i.PREV_COUNT AS PREV_COUNT_y, i.* EXCLUDE (SK_ID_CURR, PREV_COUNT)
FROM (SELECT * FROM (WITH pos_cash_balance AS ({known.format('pos_cash_balance')}) SELECT * FROM ({POS_FEATURES_SQL}))) p
FULL JOIN (SELECT * FROM (WITH credit_card_balance AS ({known.format('credit_card_balance')}) SELECT * FROM ({CARD_FEATURES_SQL}))) c
  ON p.SK_ID_CURR = c.SK_ID_CURR
FULL JOIN (SELECT * FROM (WITH installments_payments AS (
    SELECT * REPLACE (CASE WHEN NOT {paid} THEN DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
                      CASE WHEN NOT {paid} THEN AMT_PAYMENT END AS AMT_PAYMENT)
    FROM main.installments_payments WHERE DAYS_INSTALMENT <= {cutoff * DAYS_PER_MONTH}) SELECT * FROM ({INSTALMENT_FEATURES_SQL}))) i
  ON coalesce(p.SK_ID_CURR, c.SK_ID_CURR) = i.SK_ID_CURR
"""


FEATURES_AS_OF_MONTH_SQL = " UNION ALL ".join(f"SELECT * FROM ({_as_of_sql(c)})" for c in CUTOFFS)
