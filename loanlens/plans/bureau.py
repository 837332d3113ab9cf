"""Credit-bureau features: loans reported by other lenders and their monthly statuses.

Per applicant, seven features come from one aggregate over ``bureau`` (one scan,
one shuffle on SK_ID_CURR, combined map-side so the bulk applicant is reduced
before it moves).  Two more describe the applicant's first-listed loan from
the per-loan summary of ``bureau_balance``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import flag_not_equal, flag_not_negative, safe_ratio
from loanlens.operators.ordered import keep_first, rank_within_group

BUREAU_FEATURES = (
    "AVERAGE_LOAN_TYPE", "ACTIVE_LOANS_PERCENTAGE", "DAYS_DIFF_MEAN", "CREDIT_ENDDATE_PERCENTAGE",
    "DEBT_CREDIT_RATIO", "OVERDUE_DEBT_RATIO", "AVG_CREDITDAYS_PROLONGED", "MONTHS_BALANCE_LATEST",
    "STATUS_LATEST",
)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def bureau_applicant_aggs() -> dict[str, Column]:
    """The seven per-applicant bureau aggregates, to be fused in one ``agg``."""
    return {
        # Loans per distinct loan type; NULL (not infinite) when every type is missing.
        "AVERAGE_LOAN_TYPE": F.try_divide(F.count("DAYS_CREDIT").cast("double"),
                                          F.count_distinct("CREDIT_TYPE")),
        # A missing or differently spelled status counts as not closed.
        "ACTIVE_LOANS_PERCENTAGE": F.lit(100.0) * F.avg(flag_not_equal("CREDIT_ACTIVE", "Closed")),
        # Mean gap between successive loans, leading zero gap included: (max - min) / n.
        "DAYS_DIFF_MEAN": F.coalesce((F.max("DAYS_CREDIT") - F.min("DAYS_CREDIT")) / F.count(F.lit(1)),
                                     F.lit(0.0)),
        # A missing end date counts as not past.
        "CREDIT_ENDDATE_PERCENTAGE": F.lit(100.0) * F.avg(flag_not_negative("DAYS_CREDIT_ENDDATE")),
        "DEBT_CREDIT_RATIO": safe_ratio(_sum0("AMT_CREDIT_SUM_DEBT"), _sum0("AMT_CREDIT_SUM"), 100.0,
                                        absolute=True),
        "OVERDUE_DEBT_RATIO": safe_ratio(_sum0("AMT_CREDIT_SUM_OVERDUE"), _sum0("AMT_CREDIT_SUM_DEBT"),
                                         100.0, absolute=True),
        # Counts extensions, not days; a missing count is 0.
        "AVG_CREDITDAYS_PROLONGED": F.avg(F.coalesce(F.col("CNT_CREDIT_PROLONG"), F.lit(0)).cast("double")),
    }


def bureau_applicant_stats(bureau: DataFrame, with_first_loan: bool = False) -> DataFrame:
    """One row per SK_ID_CURR in ``bureau`` with the seven aggregate features.

    With ``with_first_loan`` the row also carries ``_FIRST_BUREAU``, the
    SK_ID_BUREAU of the applicant's smallest ``_seq``.
    """
    aggs = [a.alias(n) for n, a in bureau_applicant_aggs().items()]
    if with_first_loan:
        aggs.append(F.min(F.struct("_seq", "SK_ID_BUREAU"))["SK_ID_BUREAU"].alias("_FIRST_BUREAU"))
    return bureau.groupBy("SK_ID_CURR").agg(*aggs)


def _latest_status_aggs() -> list[Column]:
    first = F.min(F.struct("_seq", "MONTHS_BALANCE", "STATUS"))
    return [F.max("MONTHS_BALANCE").alias("MONTHS_BALANCE_LATEST"), first.alias("_first")]


def _latest_status_cols(keys: list[str]) -> list[Column]:
    status = F.when(F.col("_first.MONTHS_BALANCE") == F.col("MONTHS_BALANCE_LATEST"), F.col("_first.STATUS"))
    return [*[F.col(k) for k in keys], F.col("MONTHS_BALANCE_LATEST").cast("long"),
            status.alias("STATUS_LATEST")]


def bureau_latest_status(balance: DataFrame) -> DataFrame:
    """Per SK_ID_BUREAU: newest balance month, and the first-listed row's status if it is in that month.

    A loan listed oldest first, or whose newest month arrived late, gets a NULL
    status: the first row by ``_seq`` decides, as in the delivered extract.
    """
    agg = balance.groupBy("SK_ID_BUREAU").agg(*_latest_status_aggs())
    return agg.select(*_latest_status_cols(["SK_ID_BUREAU"]))


def bureau_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Nine bureau features per SK_ID_CURR in ``bureau``.

    The last two come from the applicant's first-listed loan; without balance
    rows they default to month 0 and status ``X``.  ``bureau`` is scanned once:
    its one aggregate also yields the first-listed loan id, which is joined to
    the per-loan balance summary.
    """
    stats = bureau_applicant_stats(bureau, with_first_loan=True)
    latest = bureau_latest_status(balance).withColumnRenamed("SK_ID_BUREAU", "_FIRST_BUREAU")
    out = stats.join(latest, "_FIRST_BUREAU", "left")
    return out.select(
        "SK_ID_CURR", *BUREAU_FEATURES[:7],
        F.coalesce(F.col("MONTHS_BALANCE_LATEST"), F.lit(0)).cast("long").alias("MONTHS_BALANCE_LATEST"),
        F.coalesce(F.col("STATUS_LATEST"), F.lit("X")).alias("STATUS_LATEST"),
    )


def bureau_loan_gaps(bureau: DataFrame) -> DataFrame:
    """Per bureau row: rank among the applicant's loans by newest opening date, and the gap in days.

    Ties on DAYS_CREDIT are ordered by ``_seq``.  The ranking is split into
    (applicant, day, file-range) cells so a bulk applicant is sorted by many
    tasks, not one.
    """
    cols = bureau.select("_seq", "SK_ID_CURR", "SK_ID_BUREAU", "DAYS_CREDIT")
    ranked = rank_within_group(cols, "SK_ID_CURR", "DAYS_CREDIT", "_seq", "LOAN_RANK", "DAYS_GAP")
    return ranked.select("_seq", "SK_ID_CURR", "SK_ID_BUREAU", "LOAN_RANK", "DAYS_GAP")


def first_listed_bureau_loan(bureau: DataFrame) -> DataFrame:
    """Per applicant, SK_ID_BUREAU and CREDIT_ACTIVE of the row listed first in the extract."""
    first = keep_first(bureau.select("SK_ID_CURR", "_seq", "SK_ID_BUREAU", "CREDIT_ACTIVE"), "SK_ID_CURR", "_seq")
    return first.select("SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE")


def duplicate_loan_ids(bureau: DataFrame) -> DataFrame:
    """Bureau loan ids listed on more than one row, with their row counts."""
    counts = bureau.groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("ROWS"))
    return counts.where(F.col("ROWS") > 1)


# Equivalent SQL (DuckDB) for the bureau jobs, used by the tests as an independent check.
BUREAU_APPLICANT_STATS_SQL = """
WITH s AS (
  SELECT SK_ID_CURR,
    CAST(count(DAYS_CREDIT) AS DOUBLE) / NULLIF(count(DISTINCT CREDIT_TYPE), 0) AS AVERAGE_LOAN_TYPE,
    100.0 * avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Closed' THEN 0 ELSE 1 END) AS ACTIVE_LOANS_PERCENTAGE,
    coalesce(CAST(max(DAYS_CREDIT) - min(DAYS_CREDIT) AS DOUBLE) / count(*), 0.0) AS DAYS_DIFF_MEAN,
    100.0 * avg(CASE WHEN DAYS_CREDIT_ENDDATE < 0 THEN 0 ELSE 1 END) AS CREDIT_ENDDATE_PERCENTAGE,
    abs(coalesce(100.0 * coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0)
        / NULLIF(coalesce(sum(AMT_CREDIT_SUM), 0.0), 0.0), 0.0)) AS DEBT_CREDIT_RATIO,
    abs(coalesce(100.0 * coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0.0)
        / NULLIF(coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0), 0.0), 0.0)) AS OVERDUE_DEBT_RATIO,
    avg(CAST(coalesce(CNT_CREDIT_PROLONG, 0) AS DOUBLE)) AS AVG_CREDITDAYS_PROLONGED
  FROM bureau GROUP BY SK_ID_CURR)
"""

BUREAU_LATEST_STATUS_SQL = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE_LATEST,
  CASE WHEN first_month = MONTHS_BALANCE_LATEST THEN first_status END AS STATUS_LATEST
FROM (
  SELECT SK_ID_BUREAU,
    max(MONTHS_BALANCE) OVER (PARTITION BY SK_ID_BUREAU) AS MONTHS_BALANCE_LATEST,
    MONTHS_BALANCE AS first_month, STATUS AS first_status,
    row_number() OVER (PARTITION BY SK_ID_BUREAU ORDER BY _seq) AS rn
  FROM bureau_balance) t
WHERE rn = 1
"""

BUREAU_FEATURES_SQL = BUREAU_APPLICANT_STATS_SQL + """,
first_loan AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU FROM (
    SELECT SK_ID_CURR, SK_ID_BUREAU, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY _seq) AS rn
    FROM bureau) f WHERE rn = 1),
latest AS (""" + BUREAU_LATEST_STATUS_SQL + """)
SELECT s.SK_ID_CURR, AVERAGE_LOAN_TYPE, ACTIVE_LOANS_PERCENTAGE, DAYS_DIFF_MEAN, CREDIT_ENDDATE_PERCENTAGE,
  DEBT_CREDIT_RATIO, OVERDUE_DEBT_RATIO, AVG_CREDITDAYS_PROLONGED,
  coalesce(l.MONTHS_BALANCE_LATEST, 0) AS MONTHS_BALANCE_LATEST,
  coalesce(l.STATUS_LATEST, 'X') AS STATUS_LATEST
FROM s JOIN first_loan f ON s.SK_ID_CURR = f.SK_ID_CURR
LEFT JOIN latest l ON f.SK_ID_BUREAU = l.SK_ID_BUREAU
"""

BUREAU_LOAN_GAPS_SQL = """
SELECT _seq, SK_ID_CURR, SK_ID_BUREAU,
  row_number() OVER w AS LOAN_RANK,
  coalesce(lag(DAYS_CREDIT) OVER w - DAYS_CREDIT, 0) AS DAYS_GAP
FROM bureau
WINDOW w AS (PARTITION BY SK_ID_CURR ORDER BY DAYS_CREDIT DESC, _seq)
"""

FIRST_LISTED_BUREAU_LOAN_SQL = """
SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE FROM (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE,
    row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY _seq) AS rn FROM bureau) t
WHERE rn = 1
"""

DUPLICATE_LOAN_IDS_SQL = """
SELECT SK_ID_BUREAU, count(*) AS ROWS FROM bureau GROUP BY SK_ID_BUREAU HAVING count(*) > 1
"""

BUREAU_LOANS_PER_TYPE_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, AVERAGE_LOAN_TYPE FROM s"
BUREAU_ACTIVE_PCT_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, ACTIVE_LOANS_PERCENTAGE FROM s"
BUREAU_MEAN_GAP_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, DAYS_DIFF_MEAN FROM s"
BUREAU_UNEXPIRED_PCT_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, CREDIT_ENDDATE_PERCENTAGE FROM s"
BUREAU_DEBT_CREDIT_RATIO_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, DEBT_CREDIT_RATIO FROM s"
BUREAU_OVERDUE_DEBT_RATIO_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, OVERDUE_DEBT_RATIO FROM s"
BUREAU_MEAN_PROLONGATIONS_SQL = BUREAU_APPLICANT_STATS_SQL + "SELECT SK_ID_CURR, AVG_CREDITDAYS_PROLONGED FROM s"
