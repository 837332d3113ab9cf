"""Typed access to the seven input tables.

Tables are read lazily from Parquet so that Catalyst can prune columns and push
filters into the scan; delivered CSV extracts can be read too, or imported once.  Doubles are normalised on read: NaN becomes NULL, the
single missing-value marker every job relies on.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from loanlens.session import new_run_dir
from loanlens.sources.csv import NA_TOKENS, csv_extract_scan, csv_header
from loanlens.sources.schemas import HISTORY_SCHEMAS, application_schema

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = ("bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance",
                  "installments_payments")
ALL_TABLES = APPLICATION_TABLES + HISTORY_TABLES


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read one input table from ``{data_dir}/{name}.{file_format}`` (parquet or csv) with NaN read as NULL."""
    path = f"{data_dir.rstrip('/')}/{name}.{file_format}"
    return nan_as_null(read_extract(spark, path, name) if file_format == "csv" else spark.read.parquet(path))


def read_extract(spark: SparkSession, path: str, name: str, na_tokens: tuple[str, ...] = NA_TOKENS, line_breaks: bool = True,
                 damaged_dir: str | None = None) -> DataFrame:
    """Read the delivered CSV extract of table ``name``: columns are found by their heading, rows keep file order.

    Tables whose features depend on row order get it as ``_seq``, unless the extract brings that column.
    The other arguments are those of ``csv_extract_scan``.
    """
    columns = csv_header(spark, path)
    schema = HISTORY_SCHEMAS[name] if name in HISTORY_SCHEMAS else application_schema(columns)
    types = {f.name: f.dataType for f in schema}
    fields = [StructField(c, types.get(c, StringType())) for c in columns]
    numbered = "_seq" in types and "_seq" not in columns
    return csv_extract_scan(spark, path, StructType(fields + [StructField("_seq", LongType())] * numbered),
                            new_run_dir(spark, f"extract-{name}"), na_tokens, "_seq" if numbered else "_row", line_breaks, damaged_dir)


def import_extracts(spark: SparkSession, csv_dir: str, data_dir: str, na_tokens: tuple[str, ...] = NA_TOKENS,
                    line_breaks: bool = True) -> DataFrame:
    """Write the seven CSV extracts in ``csv_dir`` as the Parquet tables in ``data_dir`` that every job reads.

    Damaged lines are set aside in ``data_dir/damaged``, a folder per table.  The report has a
    row per TABLE_NAME: ROWS imported, SHORT_LINES (another number of fields than the
    heading), TYPE_ERRORS, and MISSING cells in the imported rows.  ``line_breaks`` false
    says that no text holds any, see ``csv_extract_scan``.
    """
    source, target, reports = csv_dir.rstrip("/"), data_dir.rstrip("/"), []
    for name in ALL_TABLES:
        damaged = f"{target}/damaged/{name}"
        rows = nan_as_null(read_extract(spark, f"{source}/{name}.csv", name, na_tokens, line_breaks, damaged))
        rows.write.parquet(f"{target}/{name}.parquet")
        empty = [F.count_if(F.col(f"`{c}`").isNull()) for c in rows.columns]
        imported = spark.read.parquet(f"{target}/{name}.parquet").agg(F.count("*").alias("ROWS"), reduce(lambda a, b: a + b, empty).alias("MISSING"))
        aside = spark.read.parquet(damaged).agg(F.count_if(F.col("REASON") == "FIELD_COUNT").alias("SHORT_LINES"),
                                                F.count_if(F.col("REASON") == "TYPE").alias("TYPE_ERRORS"))
        reports.append((name, *imported.first(), *aside.first()))
    return spark.createDataFrame(reports, "TABLE_NAME string, ROWS long, MISSING long, SHORT_LINES long, TYPE_ERRORS long").select(
        "TABLE_NAME", "ROWS", "SHORT_LINES", "TYPE_ERRORS", "MISSING")


class Tables:
    """Lazily loaded input tables of one data folder, stored as ``file_format`` (parquet or csv)."""

    def __init__(self, spark: SparkSession, data_dir: str, file_format: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.file_format = file_format

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def application_train(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "application_train", self.file_format)

    @cached_property
    def application_test(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "application_test", self.file_format)

    @cached_property
    def bureau(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "bureau", self.file_format)

    @cached_property
    def bureau_balance(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "bureau_balance", self.file_format)

    @cached_property
    def pos_cash_balance(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "pos_cash_balance", self.file_format)

    @cached_property
    def credit_card_balance(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "credit_card_balance", self.file_format)

    @cached_property
    def installments_payments(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "installments_payments", self.file_format)
