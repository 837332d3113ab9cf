"""Profiles and checks of the input tables, run before (or beside) feature work.

Every report is one small DataFrame computed by grouped aggregates; nothing
but the report itself is ever collected.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import qcol
from loanlens.operators.statistics import long_median_frame, melt
from loanlens.plans.bureau import BUREAU_FEATURES_SQL, bureau_features
from loanlens.plans.preparation import APPLICATION_NUMERIC, numeric_columns
from loanlens.sources.tables import ALL_TABLES, Tables

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)

COVERAGE_SOURCES = ("bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance", "installments_payments")

# Natural key of each input table, as checked by the validation report.
TABLE_KEYS = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "bureau": ("SK_ID_BUREAU",),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "pos_cash_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "credit_card_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "installments_payments": ("SK_ID_PREV", "NUM_INSTALMENT_NUMBER"),
}


def applicant_ids(t: Tables) -> DataFrame:
    """(SK_ID_CURR, SPLIT) of every train and test applicant."""
    return (t.application_train.select("SK_ID_CURR", F.lit("train").alias("SPLIT"))
            .unionByName(t.application_test.select("SK_ID_CURR", F.lit("test").alias("SPLIT"))))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def covered_applicants(t: Tables) -> DataFrame:
    """(SOURCE, SK_ID_CURR): applicants with at least one row in each history source."""
    balance_loans = t.bureau_balance.select("SK_ID_BUREAU").distinct()
    with_balance = t.bureau.select("SK_ID_CURR", "SK_ID_BUREAU").join(balance_loans, "SK_ID_BUREAU", "left_semi")
    per_source = {
        "bureau": t.bureau, "bureau_balance": with_balance, "pos_cash_balance": t.pos_cash_balance,
        "credit_card_balance": t.credit_card_balance, "installments_payments": t.installments_payments,
    }
    return _union([df.select(F.lit(name).alias("SOURCE"), "SK_ID_CURR").distinct() for name, df in per_source.items()])


def feature_coverage_by_source(t: Tables) -> DataFrame:
    """Per split and source: applicants, applicants with history rows, and their percentage."""
    apps = applicant_ids(t)
    totals = apps.groupBy("SPLIT").agg(F.count(F.lit(1)).alias("APPLICANTS"))
    grid = totals.select("SPLIT", "APPLICANTS", F.explode(F.array(*[F.lit(s) for s in COVERAGE_SOURCES])).alias("SOURCE"))
    covered = (apps.join(covered_applicants(t), "SK_ID_CURR")
               .groupBy("SPLIT", "SOURCE").agg(F.count(F.lit(1)).alias("COVERED")))
    out = grid.join(covered, ["SPLIT", "SOURCE"], "left").fillna(0, ["COVERED"])
    return out.select("SPLIT", "SOURCE", "APPLICANTS", F.col("COVERED").cast("long"),
                      (F.lit(100.0) * F.col("COVERED") / F.col("APPLICANTS")).alias("COVERED_PCT"))


def train_test_feature_drift(t: Tables, cols: tuple[str, ...] = APPLICATION_NUMERIC) -> DataFrame:
    """Per numeric column: exact train and test medians and the percentage of NULLs in each."""
    frames = []
    for split, df in (("train", t.application_train), ("test", t.application_test)):
        frames.append(melt(df.withColumn("SPLIT", F.lit(split)), ["SPLIT"],
                           [(c, qcol(c).cast("double")) for c in cols]))
    long_df = _union(frames)
    nulls = long_df.groupBy("SPLIT", "FEATURE").agg(
        (F.lit(100.0) * F.count_if(F.col("VALUE").isNull()) / F.count(F.lit(1))).alias("NULL_PCT"))
    medians = long_median_frame(long_df, ["SPLIT", "FEATURE"])
    both = nulls.join(medians, ["SPLIT", "FEATURE"], "left")

    def pick(split: str, c: str):
        return F.max(F.when(F.col("SPLIT") == split, F.col(c)))

    return both.groupBy("FEATURE").agg(
        pick("train", "MEDIAN").alias("TRAIN_MEDIAN"), pick("test", "MEDIAN").alias("TEST_MEDIAN"),
        pick("train", "NULL_PCT").alias("TRAIN_NULL_PCT"), pick("test", "NULL_PCT").alias("TEST_NULL_PCT"))


def default_rate_by_bureau_status(t: Tables) -> DataFrame:
    """Training applicants, defaults and default rate per latest bureau status (NULL: no bureau rows)."""
    status = bureau_features(t.bureau, t.bureau_balance).select("SK_ID_CURR", "STATUS_LATEST")
    rows = t.application_train.select("SK_ID_CURR", "TARGET").join(status, "SK_ID_CURR", "left")
    return rows.groupBy("STATUS_LATEST").agg(
        F.count(F.lit(1)).alias("APPLICANTS"),
        F.count_if(F.col("TARGET") == 1).alias("DEFAULTS"),
        (F.count_if(F.col("TARGET") == 1) / F.count(F.lit(1))).alias("DEFAULT_RATE"))


def applicant_history_counts(t: Tables) -> DataFrame:
    """Per applicant: rows in each history table (0 when none), to spot bulk and empty applicants."""
    def per_applicant(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias(name))

    balance_per_loan = t.bureau_balance.groupBy("SK_ID_BUREAU").agg(F.count(F.lit(1)).alias("n"))
    loans = t.bureau.select("SK_ID_CURR", "SK_ID_BUREAU").distinct()
    balance = (loans.join(balance_per_loan, "SK_ID_BUREAU")
               .groupBy("SK_ID_CURR").agg(F.sum("n").alias("BALANCE_ROWS")))
    out = applicant_ids(t).select("SK_ID_CURR")
    for df in (per_applicant(t.bureau, "BUREAU_ROWS"), balance, per_applicant(t.pos_cash_balance, "POS_ROWS"),
               per_applicant(t.credit_card_balance, "CARD_ROWS"),
               per_applicant(t.installments_payments, "INSTALMENT_ROWS")):
        out = out.join(df, "SK_ID_CURR", "left")
    counts = ("BUREAU_ROWS", "BALANCE_ROWS", "POS_ROWS", "CARD_ROWS", "INSTALMENT_ROWS")
    return out.select("SK_ID_CURR", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def missing_profile(t: Tables) -> DataFrame:
    """Per table and column: NULL (or NaN) count and the table's row count."""
    frames = []
    for name in ALL_TABLES:
        df = t.get(name)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(qcol(c).isNull()).alias(f"_z{i}") for i, c in enumerate(df.columns)])
        long_df = melt(counts, ["_rows"], [(c, F.col(f"_z{i}")) for i, c in enumerate(df.columns)],
                       "COLUMN_NAME", "NULL_COUNT")
        frames.append(long_df.select(F.lit(name).alias("TABLE_NAME"), "COLUMN_NAME", "NULL_COUNT",
                                     F.col("_rows").alias("ROWS")))
    return _union(frames)


def history_input_validation(t: Tables) -> DataFrame:
    """Per table: rows with a NULL key, rows sharing a key, orphan rows and exact repeats (28 checks).

    The NULL-key and shared-key checks (and, for the application tables, the
    orphan check, which is 0 by definition) come from one grouped count per
    key; the orphan and repeat checks are one aggregate each.  Every aggregate
    also counts the table's rows, so the results are simply stacked.
    """
    app_ids = applicant_ids(t).select("SK_ID_CURR").distinct().withColumn("_known", F.lit(True))
    bureau_ids = t.bureau.select("SK_ID_BUREAU").distinct().withColumn("_known", F.lit(True))
    frames = []
    for name in ALL_TABLES:
        df = t.get(name)
        keys = TABLE_KEYS[name]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | qcol(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
        key_checks = [("null_key", F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("long")),
                      ("duplicate_key", F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long"))]
        checks = []
        if name in ("application_train", "application_test"):
            key_checks.append(("orphan", F.lit(0).cast("long")))
        else:
            parent, key = (bureau_ids, "SK_ID_BUREAU") if name == "bureau_balance" else (app_ids, "SK_ID_CURR")
            flagged = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).join(parent, key, "left")
            failed = F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0))
            checks.append(("orphan", flagged.agg(failed.cast("long").alias("FAILED_ROWS"), total.alias("TOTAL_ROWS"))))
        stacked = F.array(*[F.struct(F.lit(c).alias("CHECK_NAME"), e.alias("FAILED_ROWS"), total.alias("TOTAL_ROWS"))
                            for c, e in key_checks])
        frames.append(per_key.select(F.inline(stacked)).select(F.lit(name).alias("TABLE_NAME"), "CHECK_NAME",
                                                                "FAILED_ROWS", "TOTAL_ROWS"))
        content = [c for c in df.columns if c != "_seq"]
        copies = df.groupBy(*[qcol(c) for c in content]).agg(F.count(F.lit(1)).alias("n"))
        checks.append(("repeated_row", copies.agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("FAILED_ROWS"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("TOTAL_ROWS"))))
        for check, frame in checks:
            frames.append(frame.select(F.lit(name).alias("TABLE_NAME"), F.lit(check).alias("CHECK_NAME"),
                                       "FAILED_ROWS", "TOTAL_ROWS"))
    return _union(frames)


def approx_distinct_ids(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct applicant, bureau-loan and earlier-loan ids per table.

    The id columns of all tables are unpivoted into one (TABLE_NAME,
    COLUMN_NAME, ID) stream and sketched by a single grouped aggregate, so the
    wide sketch buffer is built once and each task ships one sketch per pair.
    A pair whose table is empty still reports 0.
    """
    pairs, frames = [], []
    for name in ALL_TABLES:
        df = t.get(name)
        cols = [c for c in ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV") if c in df.columns]
        pairs += [(name, c) for c in cols]
        frames.append(melt(df, [], [(c, F.col(c).cast("long")) for c in cols], "COLUMN_NAME", "ID")
                      .select(F.lit(name).alias("TABLE_NAME"), "COLUMN_NAME", "ID"))
    est = (_union(frames).groupBy("TABLE_NAME", "COLUMN_NAME")
           .agg(F.approx_count_distinct("ID", rsd).cast("double").alias("APPROX_DISTINCT")))
    listed = t.spark.createDataFrame(pairs, "TABLE_NAME string, COLUMN_NAME string")
    return (listed.join(F.broadcast(est), ["TABLE_NAME", "COLUMN_NAME"], "left")
            .select("TABLE_NAME", "COLUMN_NAME", F.coalesce("APPROX_DISTINCT", F.lit(0.0)).alias("APPROX_DISTINCT")))


def approx_feature_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (1, 25, 50, 75, 99) of each numeric training column, one pass."""
    train = t.application_train
    cols = numeric_columns(train)
    sketch = train.agg(*[F.percentile_approx(qcol(c).cast("double"), list(QUANTILES), accuracy).alias(f"q{i}")
                         for i, c in enumerate(cols)])
    long_df = melt(sketch, [], [(c, F.col(f"q{i}")) for i, c in enumerate(cols)], "FEATURE", "QS")
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("QUANTILE"), F.coalesce("QS", F.array(*[F.lit(None).cast("double")] * len(QUANTILES))).alias("VALUE"))
    return long_df.select("FEATURE", F.inline(zipped)).select("FEATURE", "QUANTILE", "VALUE")


# Equivalent SQL (DuckDB) for the profiles.
FEATURE_COVERAGE_BY_SOURCE_SQL = """
WITH apps AS (SELECT SK_ID_CURR, 'train' AS SPLIT FROM application_train
              UNION ALL SELECT SK_ID_CURR, 'test' AS SPLIT FROM application_test),
cov AS (
  SELECT DISTINCT 'bureau' AS SOURCE, SK_ID_CURR FROM bureau
  UNION ALL SELECT DISTINCT 'bureau_balance', SK_ID_CURR FROM bureau
    WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau_balance)
  UNION ALL SELECT DISTINCT 'pos_cash_balance', SK_ID_CURR FROM pos_cash_balance
  UNION ALL SELECT DISTINCT 'credit_card_balance', SK_ID_CURR FROM credit_card_balance
  UNION ALL SELECT DISTINCT 'installments_payments', SK_ID_CURR FROM installments_payments),
sources(SOURCE) AS (VALUES ('bureau'), ('bureau_balance'), ('pos_cash_balance'), ('credit_card_balance'),
                           ('installments_payments')),
tot AS (SELECT SPLIT, count(*) AS APPLICANTS FROM apps GROUP BY SPLIT),
hit AS (SELECT SPLIT, SOURCE, count(*) AS COVERED FROM apps JOIN cov USING (SK_ID_CURR) GROUP BY SPLIT, SOURCE)
SELECT tot.SPLIT, sources.SOURCE, APPLICANTS, coalesce(COVERED, 0) AS COVERED,
  100.0 * coalesce(COVERED, 0) / APPLICANTS AS COVERED_PCT
FROM tot CROSS JOIN sources LEFT JOIN hit ON hit.SPLIT = tot.SPLIT AND hit.SOURCE = sources.SOURCE
"""

TRAIN_TEST_FEATURE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS FEATURE, "
    f"(SELECT median(CAST({c} AS DOUBLE)) FROM application_train) AS TRAIN_MEDIAN, "
    f"(SELECT median(CAST({c} AS DOUBLE)) FROM application_test) AS TEST_MEDIAN, "
    f"(SELECT 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM application_train) AS TRAIN_NULL_PCT, "
    f"(SELECT 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM application_test) AS TEST_NULL_PCT"
    for c in APPLICATION_NUMERIC)

APPLICANT_HISTORY_COUNTS_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test),
b AS (SELECT SK_ID_CURR, count(*) AS n FROM bureau GROUP BY SK_ID_CURR),
bb AS (SELECT l.SK_ID_CURR, sum(x.n) AS n
       FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau) l
       JOIN (SELECT SK_ID_BUREAU, count(*) AS n FROM bureau_balance GROUP BY SK_ID_BUREAU) x USING (SK_ID_BUREAU)
       GROUP BY l.SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) AS n FROM pos_cash_balance GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, count(*) AS n FROM credit_card_balance GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, count(*) AS n FROM installments_payments GROUP BY SK_ID_CURR)
SELECT apps.SK_ID_CURR, coalesce(b.n, 0) AS BUREAU_ROWS, CAST(coalesce(bb.n, 0) AS BIGINT) AS BALANCE_ROWS,
  coalesce(p.n, 0) AS POS_ROWS, coalesce(c.n, 0) AS CARD_ROWS, coalesce(i.n, 0) AS INSTALMENT_ROWS
FROM apps LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN bb USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR)
LEFT JOIN c USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
"""

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TABLE_NAME, COLUMN_NAME, NULL_COUNT, (SELECT count(*) FROM {t}) AS ROWS FROM "
    f"(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME COLUMN_NAME VALUE NULL_COUNT)"
    for t in ALL_TABLES)

DEFAULT_RATE_BY_BUREAU_STATUS_SQL = """
WITH f AS (""" + BUREAU_FEATURES_SQL + """)
SELECT f.STATUS_LATEST, count(*) AS APPLICANTS, count(*) FILTER (WHERE a.TARGET = 1) AS DEFAULTS,
  count(*) FILTER (WHERE a.TARGET = 1) / count(*) AS DEFAULT_RATE
FROM application_train a LEFT JOIN f ON a.SK_ID_CURR = f.SK_ID_CURR
GROUP BY f.STATUS_LATEST
"""


SEGMENTS = ("NAME_CONTRACT_TYPE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "REGION_RATING_CLIENT")


def default_rate_by_segment(train: DataFrame) -> DataFrame:
    """Applicants and defaults for every combination of SEGMENTS, with all subtotals and the grand total.

    GROUPED_BY names the columns that define a row, so a missing value there is told from a subtotal.
    """
    # A column may be missing in its own right, so the names come from the grouping, not from its values.
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in SEGMENTS))
    return train.cube(*SEGMENTS).agg(
        named.alias("GROUPED_BY"), F.count("*").alias("APPLICANTS"), F.count_if(F.col("TARGET") == 1).alias("DEFAULTS")).select(
        "GROUPED_BY", *SEGMENTS, "APPLICANTS", "DEFAULTS", (F.col("DEFAULTS") / F.col("APPLICANTS")).alias("DEFAULT_RATE"))


DEFAULT_RATE_BY_SEGMENT_SQL = " UNION ALL ".join(
    f"SELECT '{','.join(kept)}' AS GROUPED_BY, " + ", ".join(c if c in kept else f"NULL AS {c}" for c in SEGMENTS)
    + ", count(*) AS APPLICANTS, count(*) FILTER (WHERE TARGET = 1) AS DEFAULTS, "
    + "count(*) FILTER (WHERE TARGET = 1) / count(*) AS DEFAULT_RATE FROM application_train"
    + (f" GROUP BY {', '.join(kept)}" if kept else "")
    for n in range(len(SEGMENTS) + 1) for kept in combinations(SEGMENTS, n))
