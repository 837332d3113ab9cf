"""Point-of-sale and cash loan features from monthly balance rows.

A loan's "latest rows" are all its rows at its greatest MONTHS_BALANCE (ties
and re-delivered rows kept).  Instead of a window over each loan, the roll-up
is three aggregates: per (loan, month), per loan (keeping the newest month's
partial sums with ``max(struct(month, ...))``) and per applicant.  Each
combines map-side before its shuffle, so neither a bulk applicant nor a loan
with many rows is ever handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.ordered import latest_rows_by_join

# The eight contract statuses whose shares are features, in output order.
POS_STATUSES = ("Active", "Amortized debt", "Approved", "Canceled", "Completed", "Demand",
                "Returned to the store", "Signed")

DPD_STATS = ("SK_DPD_MAX", "SK_DPD_SUM", "SK_DPD_MEAN", "SK_DPD_DEF_MAX", "SK_DPD_DEF_SUM", "SK_DPD_DEF_MEAN")


def status_feature_name(status: str) -> str:
    return f"NAME_CONTRACT_STATUS_{status.replace(' ', '_')}_MEAN"


POS_FEATURES = ("PREV_COUNT", "CNT_INSTALMENT_MEAN", "CNT_INSTALMENT_FUTURE_MEAN",
                *[f"{s}_MEAN" for s in DPD_STATS], "LATEST_BALANCE_MEAN",
                *[status_feature_name(s) for s in POS_STATUSES])


def pos_record_count(pos: DataFrame) -> DataFrame:
    """Per applicant, the number of monthly rows (not loans)."""
    return pos.groupBy("SK_ID_CURR").agg(F.count("SK_ID_PREV").alias("PREV_COUNT"))


def _dpd_from_sums(prefix: str, key: str) -> list[Column]:
    return [F.max(f"{key}_max").cast("long").alias(f"{prefix}_MAX"),
            F.coalesce(F.sum(f"{key}_sum"), F.lit(0)).cast("long").alias(f"{prefix}_SUM"),
            F.try_divide(F.sum(f"{key}_sum"), F.sum(f"{key}_n")).alias(f"{prefix}_MEAN")]


def loan_month_sums(pos: DataFrame) -> DataFrame:
    """Additive partial sums per (loan, month, applicant, status): the only pass over raw rows.

    Most months of a loan have one row, so the status is a key: a counter per status would only make the sums wider.
    """
    return pos.groupBy("SK_ID_PREV", "MONTHS_BALANCE", "SK_ID_CURR", "NAME_CONTRACT_STATUS").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("CNT_INSTALMENT").alias("ci_sum"), F.count("CNT_INSTALMENT").alias("ci_n"),
        F.sum("CNT_INSTALMENT_FUTURE").alias("cf_sum"), F.count("CNT_INSTALMENT_FUTURE").alias("cf_n"),
        F.max("SK_DPD").alias("dpd_max"), F.sum("SK_DPD").alias("dpd_sum"), F.count("SK_DPD").alias("dpd_n"),
        F.max("SK_DPD_DEF").alias("def_max"), F.sum("SK_DPD_DEF").alias("def_sum"),
        F.count("SK_DPD_DEF").alias("def_n"))


def pos_loan_delinquency(pos: DataFrame) -> DataFrame:
    """Per loan: max, total and mean days past due, plain and with tolerance, over all its months.

    SK_ID_CURR is the loan's applicant: the one holding most of its rows (the
    smaller id on a tie), so a stray row under another applicant cannot split
    the loan.
    """
    shares = pos.groupBy("SK_ID_PREV", "SK_ID_CURR").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("SK_DPD").alias("dpd_max"), F.sum("SK_DPD").alias("dpd_sum"), F.count("SK_DPD").alias("dpd_n"),
        F.max("SK_DPD_DEF").alias("def_max"), F.sum("SK_DPD_DEF").alias("def_sum"),
        F.count("SK_DPD_DEF").alias("def_n"))
    owner = F.max(F.struct("rows", (-F.col("SK_ID_CURR")).alias("neg_curr")))["neg_curr"]
    return shares.where("SK_ID_PREV is not null").groupBy("SK_ID_PREV").agg(
        (-owner).alias("SK_ID_CURR"), *_dpd_from_sums("SK_DPD", "dpd"), *_dpd_from_sums("SK_DPD_DEF", "def"))


def pos_latest_snapshot(pos: DataFrame) -> DataFrame:
    """Each loan's rows at its newest month, ties and repeated rows kept, month named LATEST_BALANCE."""
    latest = latest_rows_by_join(pos, "SK_ID_PREV", "MONTHS_BALANCE")
    return latest.select("SK_ID_PREV", "SK_ID_CURR", F.col("MONTHS_BALANCE").alias("LATEST_BALANCE"),
                         "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF")


def _latest_row_means(months: DataFrame) -> DataFrame:
    """The features of pos_features for every SK_ID_CURR in ``loan_month_sums``, and LATEST_ROWS, the number of rows behind the means (NULL for none)."""
    # A loan has few (month, applicant, status) sums, however many rows it has, so its totals are a window over them.
    loan = Window.partitionBy("SK_ID_PREV")
    totals = {"top": F.max("MONTHS_BALANCE"), "SK_DPD_MAX": F.max("dpd_max"), "SK_DPD_SUM": F.sum("dpd_sum"),
              "dpd_all": F.sum("dpd_n"), "SK_DPD_DEF_MAX": F.max("def_max"), "SK_DPD_DEF_SUM": F.sum("def_sum"),
              "def_all": F.sum("def_n")}
    rows = months.select("*", *[F.when(F.col("SK_ID_PREV").isNotNull(), total.over(loan)).alias(name)
                                for name, total in totals.items()])
    rows = rows.withColumns({
        "SK_DPD_SUM": F.when(F.col("SK_ID_PREV").isNotNull(), F.coalesce("SK_DPD_SUM", F.lit(0))),
        "SK_DPD_DEF_SUM": F.when(F.col("SK_ID_PREV").isNotNull(), F.coalesce("SK_DPD_DEF_SUM", F.lit(0))),
        "SK_DPD_MEAN": F.try_divide("SK_DPD_SUM", "dpd_all"), "SK_DPD_DEF_MEAN": F.try_divide("SK_DPD_DEF_SUM", "def_all")})
    latest = F.col("MONTHS_BALANCE") == F.col("top")
    w = F.when(latest, F.col("rows"))

    def at_latest(c: str) -> Column:
        return F.sum(F.when(latest, F.col(c)))

    def weighted_mean(c: str) -> Column:
        return F.try_divide(F.sum(w * F.col(c)), F.sum(F.when(F.col(c).isNotNull(), w)))

    return rows.groupBy("SK_ID_CURR").agg(
        F.coalesce(F.sum(F.when(F.col("SK_ID_PREV").isNotNull(), F.col("rows"))), F.lit(0)).cast("long").alias("PREV_COUNT"),
        F.coalesce(F.try_divide(at_latest("ci_sum"), at_latest("ci_n")), F.lit(0.0)).alias("CNT_INSTALMENT_MEAN"),
        F.coalesce(F.try_divide(at_latest("cf_sum"), at_latest("cf_n")), F.lit(0.0))
        .alias("CNT_INSTALMENT_FUTURE_MEAN"),
        *[weighted_mean(s).alias(f"{s}_MEAN") for s in DPD_STATS],
        F.try_divide(F.sum(w * F.col("top")), F.sum(w)).alias("LATEST_BALANCE_MEAN"), F.sum(w).alias("LATEST_ROWS"),
        *[F.coalesce(F.try_divide(F.sum(F.when(F.col("NAME_CONTRACT_STATUS") == s, w)), F.sum(w)), F.lit(0.0)).alias(status_feature_name(s))
          for s in POS_STATUSES],
    )


def pos_features(pos: DataFrame) -> DataFrame:
    """Eighteen features per SK_ID_CURR that holds a latest row of a loan; other applicants have none.

    A loan is an SK_ID_PREV; its latest rows are its rows at its greatest
    month, whichever applicant they are filed under.  Means run over the
    applicant's latest rows, so a loan with two rows at its newest month weighs
    twice.  The two instalment-count means are 0 when all their values are
    missing; a status never seen gives 0.
    """
    return features_from_sums(loan_month_sums(pos))


def features_from_sums(months: DataFrame) -> DataFrame:
    """The features of pos_features from what ``loan_month_sums`` gives, or from a choice of its months."""
    return _latest_row_means(months).where("LATEST_ROWS > 0").drop("LATEST_ROWS")


def pos_status_mix(pos: DataFrame) -> DataFrame:
    """Per applicant, the share of latest rows in each of the eight statuses; all 0 without any."""
    return _latest_row_means(loan_month_sums(pos)).select("SK_ID_CURR", *[status_feature_name(s) for s in POS_STATUSES])


def pos_delinquency_by_month(pos: DataFrame) -> DataFrame:
    """Portfolio view: rows, distinct loans and delinquency per balance month and contract status."""
    return pos.groupBy("MONTHS_BALANCE", "NAME_CONTRACT_STATUS").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct("SK_ID_PREV").alias("LOANS"),
        F.avg("SK_DPD").alias("MEAN_DPD"),
        (F.lit(100.0) * F.count_if(F.col("SK_DPD") > 0) / F.count(F.lit(1))).alias("LATE_PCT"),
    )


# Equivalent SQL (DuckDB) for the point-of-sale jobs.
POS_RECORD_COUNT_SQL = """
SELECT SK_ID_CURR, count(SK_ID_PREV) AS PREV_COUNT FROM pos_cash_balance GROUP BY SK_ID_CURR
"""

POS_LOAN_DELINQUENCY_SQL = """
SELECT d.SK_ID_PREV, o.SK_ID_CURR, SK_DPD_MAX, SK_DPD_SUM, SK_DPD_MEAN, SK_DPD_DEF_MAX, SK_DPD_DEF_SUM,
  SK_DPD_DEF_MEAN
FROM (
  SELECT SK_ID_PREV,
    max(SK_DPD) AS SK_DPD_MAX, coalesce(sum(SK_DPD), 0) AS SK_DPD_SUM, avg(SK_DPD) AS SK_DPD_MEAN,
    max(SK_DPD_DEF) AS SK_DPD_DEF_MAX, coalesce(sum(SK_DPD_DEF), 0) AS SK_DPD_DEF_SUM,
    avg(SK_DPD_DEF) AS SK_DPD_DEF_MEAN
  FROM pos_cash_balance GROUP BY SK_ID_PREV) d
JOIN (
  SELECT SK_ID_PREV, SK_ID_CURR FROM (
    SELECT SK_ID_PREV, SK_ID_CURR,
      row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY count(*) DESC, SK_ID_CURR) AS rn
    FROM pos_cash_balance GROUP BY SK_ID_PREV, SK_ID_CURR) x
  WHERE rn = 1) o ON d.SK_ID_PREV = o.SK_ID_PREV
"""

POS_LATEST_SNAPSHOT_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE AS LATEST_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE,
  NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF
FROM (SELECT *, max(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_PREV) AS top FROM pos_cash_balance) t
WHERE MONTHS_BALANCE = top
"""

POS_FEATURES_SQL = """
WITH loan AS (""" + POS_LOAN_DELINQUENCY_SQL + """),
latest AS (""" + POS_LATEST_SNAPSHOT_SQL + """),
agg AS (
  SELECT l.SK_ID_CURR,
    coalesce(avg(l.CNT_INSTALMENT), 0.0) AS CNT_INSTALMENT_MEAN,
    coalesce(avg(l.CNT_INSTALMENT_FUTURE), 0.0) AS CNT_INSTALMENT_FUTURE_MEAN,
    avg(d.SK_DPD_MAX) AS SK_DPD_MAX_MEAN, avg(d.SK_DPD_SUM) AS SK_DPD_SUM_MEAN,
    avg(d.SK_DPD_MEAN) AS SK_DPD_MEAN_MEAN, avg(d.SK_DPD_DEF_MAX) AS SK_DPD_DEF_MAX_MEAN,
    avg(d.SK_DPD_DEF_SUM) AS SK_DPD_DEF_SUM_MEAN, avg(d.SK_DPD_DEF_MEAN) AS SK_DPD_DEF_MEAN_MEAN,
    avg(l.LATEST_BALANCE) AS LATEST_BALANCE_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Active' THEN 1.0 ELSE 0.0 END) AS NAME_CONTRACT_STATUS_Active_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Amortized debt' THEN 1.0 ELSE 0.0 END)
      AS NAME_CONTRACT_STATUS_Amortized_debt_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Approved' THEN 1.0 ELSE 0.0 END) AS NAME_CONTRACT_STATUS_Approved_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Canceled' THEN 1.0 ELSE 0.0 END) AS NAME_CONTRACT_STATUS_Canceled_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Completed' THEN 1.0 ELSE 0.0 END)
      AS NAME_CONTRACT_STATUS_Completed_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Demand' THEN 1.0 ELSE 0.0 END) AS NAME_CONTRACT_STATUS_Demand_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Returned to the store' THEN 1.0 ELSE 0.0 END)
      AS NAME_CONTRACT_STATUS_Returned_to_the_store_MEAN,
    avg(CASE WHEN l.NAME_CONTRACT_STATUS = 'Signed' THEN 1.0 ELSE 0.0 END) AS NAME_CONTRACT_STATUS_Signed_MEAN
  FROM latest l JOIN loan d ON l.SK_ID_PREV = d.SK_ID_PREV
  GROUP BY l.SK_ID_CURR)
SELECT c.PREV_COUNT, a.* FROM (""" + POS_RECORD_COUNT_SQL + """) c JOIN agg a ON c.SK_ID_CURR = a.SK_ID_CURR
"""

POS_STATUS_MIX_SQL = ("SELECT c.SK_ID_CURR, "
                      + ", ".join(f"coalesce({n}, 0.0) AS {n}" for n in map(status_feature_name, POS_STATUSES))
                      + " FROM (" + POS_RECORD_COUNT_SQL + ") c LEFT JOIN (" + POS_FEATURES_SQL + ") f ON c.SK_ID_CURR = f.SK_ID_CURR")

POS_DELINQUENCY_BY_MONTH_SQL = """
SELECT MONTHS_BALANCE, NAME_CONTRACT_STATUS, count(*) AS ROWS, count(DISTINCT SK_ID_PREV) AS LOANS,
  avg(SK_DPD) AS MEAN_DPD, 100.0 * count(*) FILTER (WHERE SK_DPD > 0) / count(*) AS LATE_PCT
FROM pos_cash_balance GROUP BY MONTHS_BALANCE, NAME_CONTRACT_STATUS
"""
