"""Clean the history tables before feature work, keeping what is set aside.

A row is an orphan when its applicant (or, for monthly bureau statuses, its
loan) is unknown, and repeated when a row that stays equals it in everything
but ``_seq``.  Split payments and other rows that merely share a key stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import qcol
from loanlens.plans.profiling import applicant_ids
from loanlens.sources.tables import HISTORY_TABLES, Tables

#: The columns that name a row's loan and its period in each table.
LOAN_AND_PERIOD = {
    "bureau": ("SK_ID_BUREAU", "DAYS_CREDIT"),
    "bureau_balance": ("SK_ID_BUREAU", "MONTHS_BALANCE"),
    "pos_cash_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "credit_card_balance": ("SK_ID_PREV", "MONTHS_BALANCE"),
    "installments_payments": ("SK_ID_PREV", "NUM_INSTALMENT_NUMBER"),
}


def likely_repeated(rows: DataFrame, content: list[str]) -> DataFrame:
    """The rows whose ``content`` columns have the same hash as those of another row: all repeated rows, and hardly any other."""
    hashed = rows.withColumn("_hash", F.xxhash64(*map(qcol, content)))
    return hashed.join(hashed.groupBy("_hash").count().where("count > 1"), "_hash", "left_semi").drop("_hash")


def split_rows(rows: DataFrame, parents: DataFrame, key: str, work_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean rows as ``clean/<name>.parquet`` and the others, with their REASON, as ``quarantine/<name>.parquet``.

    Hashes tell which rows may be repeated; only these are compared whole, by one
    aggregate, and joined back, so no task ever holds all copies of a row.
    """
    spark = rows.sparkSession
    known = parents.select(F.col(key).alias("_parent")).distinct()
    tagged = rows.withColumn("_row", F.monotonically_increasing_id()).join(known, F.col(key) == F.col("_parent"), "left")
    tagged.write.parquet(f"{work_dir}/tagged/{name}.parquet")  # fixes the row numbers
    tagged = spark.read.parquet(f"{work_dir}/tagged/{name}.parquet")
    place = F.struct(*[qcol(c) for c in ("_seq", "_row") if c in tagged.columns])
    content = [c for c in rows.columns if c != "_seq"]
    sound = likely_repeated(tagged.where("_parent is not null"), content).withColumn("_place", place).withColumn(
        "_content", F.struct(*map(qcol, content)))  # inside a struct, nulls are equal
    repeats = sound.groupBy("_content").agg(F.min("_place").alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    repeated = sound.join(repeats, "_content").where("_place != _first")
    aside = (tagged.where("_parent is null").select(*map(qcol, rows.columns), "_row", F.lit("orphan").alias("REASON"))
             .unionByName(repeated.select(*map(qcol, rows.columns), "_row", F.lit("repeated").alias("REASON"))))
    aside.write.parquet(f"{work_dir}/quarantine/{name}.parquet")
    aside = spark.read.parquet(f"{work_dir}/quarantine/{name}.parquet")
    tagged.join(aside.select("_row"), "_row", "left_anti").select(*map(qcol, rows.columns)).write.parquet(
        f"{work_dir}/clean/{name}.parquet")
    return spark.read.parquet(f"{work_dir}/clean/{name}.parquet"), aside.drop("_row")


def history_quarantine(t: Tables, work_dir: str) -> DataFrame:
    """Clean the five history tables into ``work_dir``; count what was set aside per table, reason, loan and period."""
    applicants, found, clean = applicant_ids(t), [], {}
    for name in HISTORY_TABLES:
        parents, key = (clean["bureau"], "SK_ID_BUREAU") if name == "bureau_balance" else (applicants, "SK_ID_CURR")
        clean[name], aside = split_rows(t.get(name), parents, key, work_dir, name)
        loan, period = (F.col(c).cast("long") for c in LOAN_AND_PERIOD[name])
        found.append(aside.groupBy(F.lit(name).alias("TABLE_NAME"), "REASON", loan.alias("LOAN_ID"), period.alias("PERIOD"))
                     .agg(F.count("*").alias("ROWS")))
    return reduce(DataFrame.unionByName, found)


def _quarantine_sql(name: str) -> str:
    loan, period = LOAN_AND_PERIOD[name]
    seq = "" if name in ("pos_cash_balance", "credit_card_balance") else "EXCLUDE (_seq)"
    known = ("SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau JOIN apps USING (SK_ID_CURR))" if name == "bureau_balance"
             else "SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps)")
    return f"""
SELECT '{name}' AS TABLE_NAME, 'orphan' AS REASON, {loan} AS LOAN_ID, {period} AS PERIOD, count(*) AS ROWS
FROM {name} WHERE ({known}) IS NOT TRUE GROUP BY ALL
UNION ALL
SELECT '{name}', 'repeated', {loan}, {period}, CAST(sum(n - 1) AS BIGINT)
FROM (SELECT {loan}, {period}, count(*) AS n FROM (SELECT * {seq} FROM {name} WHERE {known}) AS r GROUP BY r, {loan}, {period})
WHERE n > 1 GROUP BY ALL"""


HISTORY_QUARANTINE_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)
""" + "\nUNION ALL\n".join(map(_quarantine_sql, HISTORY_TABLES))
