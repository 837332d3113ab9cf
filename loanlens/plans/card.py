"""Revolving-card features from monthly card balance rows.

Three chained aggregates: per (loan, credit limit) period, per loan, per
applicant.  Row-level totals ride along as additive partial sums, so every
feature comes out of the same three shuffles, each combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import replace_infinite

CARD_FEATURES = ("INSTALLMENTS_PER_LOAN", "CREDIT_LOAD", "DPD_COUNT", "AVG_DPD", "PERCENTAGE_MISSED_PAYMENTS",
                 "CASH_CARD_RATIO", "DRAWINGS_RATIO")


def card_applicant_stats(card: DataFrame) -> DataFrame:
    """The seven card features per SK_ID_CURR, NULL where a ratio is undefined."""
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    periods = card.groupBy("SK_ID_CURR", "SK_ID_PREV", "AMT_CREDIT_LIMIT_ACTUAL").agg(
        F.max("AMT_BALANCE").alias("peak"),
        F.max("CNT_INSTALMENT_MATURE_CUM").alias("mature"),
        # A missing SK_DPD counts as a late month.
        F.count_if(~F.coalesce(F.col("SK_DPD") == 0, F.lit(False))).alias("late"),
        F.sum("SK_DPD").alias("dpd_sum"), F.count("SK_DPD").alias("dpd_n"),
        F.count_if(F.coalesce(F.col("AMT_PAYMENT_CURRENT") < F.col("AMT_INST_MIN_REGULARITY"), F.lit(False)))
        .alias("missed"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("AMT_DRAWINGS_ATM_CURRENT").alias("atm"), F.sum("AMT_DRAWINGS_CURRENT").alias("draw"),
        F.sum("CNT_DRAWINGS_CURRENT").alias("draw_n"),
    )
    # Peak-to-limit load of a period; periods with a NULL limit never count.
    has_limit = limit.isNotNull()
    bad = has_limit & (limit == 0) & (F.col("peak") != 0)
    usable = has_limit & (limit != 0)
    loans = periods.groupBy("SK_ID_CURR", "SK_ID_PREV").agg(
        F.max("mature").alias("mature"),
        F.bool_or(F.coalesce(bad, F.lit(False))).alias("bad_load"),
        F.sum(F.when(usable, F.col("peak") / limit)).alias("load_sum"),
        F.count(F.when(usable, F.col("peak"))).alias("load_n"),
        *[F.sum(c).alias(c) for c in ("late", "dpd_sum", "dpd_n", "missed", "rows", "atm", "draw", "draw_n")],
    )
    loan_count = F.count(F.lit(1))
    return loans.groupBy("SK_ID_CURR").agg(
        F.try_divide(F.coalesce(F.sum("mature"), F.lit(0.0)), loan_count).try_cast("long")
        .alias("INSTALLMENTS_PER_LOAN"),
        F.when(F.bool_or("bad_load"), F.lit(0.0))
        .otherwise(F.try_divide(F.sum("load_sum"), F.sum("load_n"))).alias("CREDIT_LOAD"),
        (F.sum("late") / loan_count).alias("DPD_COUNT"),
        F.try_divide(F.sum("dpd_sum"), F.sum("dpd_n")).alias("AVG_DPD"),
        (F.lit(100.0) * F.sum("missed") / F.sum("rows")).alias("PERCENTAGE_MISSED_PAYMENTS"),
        F.try_divide(F.lit(100.0) * F.coalesce(F.sum("atm"), F.lit(0.0)), F.coalesce(F.sum("draw"), F.lit(0.0)))
        .alias("CASH_CARD_RATIO"),
        F.try_divide(F.lit(100.0) * F.coalesce(F.sum("draw"), F.lit(0.0)), F.coalesce(F.sum("draw_n"), F.lit(0)))
        .alias("DRAWINGS_RATIO"),
    )


def card_features(card: DataFrame) -> DataFrame:
    """Seven card features per applicant; every missing, NaN or infinite value becomes 0."""
    stats = card_applicant_stats(card)
    return stats.select(
        "SK_ID_CURR",
        F.coalesce(F.col("INSTALLMENTS_PER_LOAN"), F.lit(0)).alias("INSTALLMENTS_PER_LOAN"),
        *[F.coalesce(replace_infinite(c), F.lit(0.0)).alias(c) for c in CARD_FEATURES[1:]],
    )


# Equivalent SQL (DuckDB) for the card jobs: one CTE ``c`` with every raw card feature.
CARD_APPLICANT_STATS_SQL = """
WITH periods AS (
  SELECT SK_ID_CURR, SK_ID_PREV, AMT_CREDIT_LIMIT_ACTUAL AS lim, max(AMT_BALANCE) AS peak
  FROM credit_card_balance WHERE AMT_CREDIT_LIMIT_ACTUAL IS NOT NULL
  GROUP BY SK_ID_CURR, SK_ID_PREV, AMT_CREDIT_LIMIT_ACTUAL),
load AS (
  SELECT SK_ID_CURR,
    CASE WHEN bool_or(lim = 0 AND peak <> 0) THEN 0.0
         ELSE avg(CASE WHEN lim <> 0 THEN peak / lim END) END AS CREDIT_LOAD
  FROM periods GROUP BY SK_ID_CURR),
loans AS (
  SELECT SK_ID_CURR, SK_ID_PREV, max(CNT_INSTALMENT_MATURE_CUM) AS mature,
    count(*) FILTER (WHERE SK_DPD IS DISTINCT FROM 0) AS late
  FROM credit_card_balance GROUP BY SK_ID_CURR, SK_ID_PREV),
per_loan AS (
  SELECT SK_ID_CURR, trunc(coalesce(sum(mature), 0.0) / count(*))::BIGINT AS INSTALLMENTS_PER_LOAN,
    CAST(sum(late) AS DOUBLE) / count(*) AS DPD_COUNT
  FROM loans GROUP BY SK_ID_CURR),
rows_ AS (
  SELECT SK_ID_CURR, avg(SK_DPD) AS AVG_DPD,
    100.0 * count(*) FILTER (WHERE AMT_PAYMENT_CURRENT < AMT_INST_MIN_REGULARITY) / count(*)
      AS PERCENTAGE_MISSED_PAYMENTS,
    100.0 * coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0.0) / NULLIF(coalesce(sum(AMT_DRAWINGS_CURRENT), 0.0), 0.0)
      AS CASH_CARD_RATIO,
    100.0 * coalesce(sum(AMT_DRAWINGS_CURRENT), 0.0) / NULLIF(coalesce(sum(CNT_DRAWINGS_CURRENT), 0), 0)
      AS DRAWINGS_RATIO
  FROM credit_card_balance GROUP BY SK_ID_CURR),
c AS (
  SELECT r.SK_ID_CURR, p.INSTALLMENTS_PER_LOAN, l.CREDIT_LOAD, p.DPD_COUNT, r.AVG_DPD,
    r.PERCENTAGE_MISSED_PAYMENTS, r.CASH_CARD_RATIO, r.DRAWINGS_RATIO
  FROM rows_ r JOIN per_loan p ON r.SK_ID_CURR = p.SK_ID_CURR
  LEFT JOIN load l ON r.SK_ID_CURR = l.SK_ID_CURR)
"""

CARD_FEATURES_SQL = CARD_APPLICANT_STATS_SQL + """
SELECT SK_ID_CURR, coalesce(INSTALLMENTS_PER_LOAN, 0) AS INSTALLMENTS_PER_LOAN,
  coalesce(CREDIT_LOAD, 0.0) AS CREDIT_LOAD, coalesce(DPD_COUNT, 0.0) AS DPD_COUNT,
  coalesce(AVG_DPD, 0.0) AS AVG_DPD, coalesce(PERCENTAGE_MISSED_PAYMENTS, 0.0) AS PERCENTAGE_MISSED_PAYMENTS,
  coalesce(CASH_CARD_RATIO, 0.0) AS CASH_CARD_RATIO, coalesce(DRAWINGS_RATIO, 0.0) AS DRAWINGS_RATIO
FROM c
"""

CARD_INSTALMENTS_PER_LOAN_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, INSTALLMENTS_PER_LOAN FROM c"
CARD_CREDIT_LOAD_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, CREDIT_LOAD FROM c"
CARD_LATE_MONTHS_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, DPD_COUNT FROM c"
CARD_MEAN_DPD_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, AVG_DPD FROM c"
CARD_MISSED_PAYMENT_PCT_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, PERCENTAGE_MISSED_PAYMENTS FROM c"
CARD_CASH_RATIO_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, CASH_CARD_RATIO FROM c"
CARD_DRAWINGS_RATIO_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, DRAWINGS_RATIO FROM c"

# Late months and mean days past due as kept current by the card stream.
CARD_DELINQUENCY_SQL = CARD_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, DPD_COUNT, AVG_DPD FROM c"
