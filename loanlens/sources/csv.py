"""Headed CSV extracts: the format lenders deliver and the submission format.

Writing keeps values exactly: NULL is an empty unquoted field, an empty string
is a quoted empty field, surrounding blanks are kept, and doubles are written
in their shortest round-trip form.  Reading applies a declared schema instead
of inferring types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

_COMMON = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "encoding": "UTF-8", "multiLine": "true", "lineSep": "\n"}
# Writing: NULL is an empty unquoted field and an empty string a quoted one ("").
_WRITE = {**_COMMON, "nullValue": "", "escapeQuotes": "true"}
# Reading: the parser turns an unquoted empty field into the null marker and a quoted one into "";
# a marker that cannot occur in text keeps the two apart.
_READ = {**_COMMON, "nullValue": "\u0000", "emptyValue": ""}


# Text may hold line breaks, so ``csv_scan`` reads a file by one task; this keeps the files short.
ROWS_PER_FILE = 1_000_000


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV part files (one per partition; no single-writer bottleneck)."""
    df.write.mode("overwrite").options(**_WRITE).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; empty unquoted fields are NULL."""
    return spark.read.options(**_READ).option("mode", "FAILFAST").schema(schema).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the heading of a CSV file or folder."""
    return spark.read.options(**_READ).csv(path).columns


def csv_roundtrip(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` as CSV and read it back with ``schema``."""
    csv_sink(df, path)
    return csv_scan(df.sparkSession, path, schema)


# Text that spreadsheet and pandas-style readers treat as a missing value (pandas' default NA tokens).
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
             "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def ends_in_quotes(line: Column) -> Column:
    """Whether a CSV line, begun outside quotes, ends inside a quoted field.  A quote within an unquoted field is text."""
    plain = F.regexp_replace(line, r'\\["\\]', "x")
    return F.regexp_replace(plain, '(^|,)"[^"]*"[^,]*', "$1x").rlike('(^|,)"')


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def simple_lines(spark: SparkSession, path: str) -> bool:
    """Whether each line of a CSV file or folder is a record of its own (or wholly empty), so that any split can be read alone."""
    line = F.col("value")
    joined = line.contains('"') & ends_in_quotes(line)
    return csv_lines(spark, path).where(joined | ((line != "") & (F.trim(line, F.lit(" \t\r")) == ""))).isEmpty()


def csv_records(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """The records of CSV files whose texts may hold line breaks, without headings: (value, _file, _record), numbered from 1 in each file.

    Every split of a file is read by its own task.  A split may begin inside quotes or not, so its lines
    are judged for both cases; what is true follows from the ends of the splits before it, one row each.
    """
    line = F.col("value")
    quoted = line.contains('"')
    lines = csv_lines(spark, path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), F.when(quoted, ends_in_quotes(line)).otherwise(False).cast("int").alias("_opens"),
        F.when(quoted, ends_in_quotes(F.concat(F.lit('"'), line))).otherwise(True).cast("int").alias("_stays"))
    order = Window.partitionBy("_file", "_block").orderBy("_line")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # A line keeps the state, turns it round, or ends in the same state from either.
    lines = lines.withColumn("_turns", F.sum((F.col("_opens") > F.col("_stays")).cast("int")).over(so_far) % 2).withColumn(
        "_sure", F.last(F.when(F.col("_opens") == F.col("_stays"), F.col("_opens").bitwiseXOR(F.col("_turns"))), ignorenulls=True).over(so_far))
    for begun in (0, 1):
        after, before = f"_after_{begun}", f"_before_{begun}"
        lines = lines.withColumn(after, F.coalesce("_sure", F.lit(begun)).bitwiseXOR(F.col("_turns")).cast("int"))
        lines = lines.withColumn(before, F.lag(after, 1, begun).over(order))
        lines = lines.withColumn(f"_n_{begun}", F.sum(((F.col(before) == 0) & (line != "")).cast("int")).over(so_far))
    both = [F.array(f"_{name}_0", f"_{name}_1").alias(f"_{name}") for name in ("before", "after", "n")]
    lines.select("value", "_file", "_block", "_line", *both).write.parquet(f"{work_dir}/lines")
    lines = spark.read.parquet(f"{work_dir}/lines")
    ends, starts = lines.groupBy("_file", "_block").agg(F.max_by(F.struct("_after", "_n"), "_line").alias("end")), []
    for split in sorted(ends.collect()):  # one row per split
        if not starts or starts[-1][0] != split["_file"]:
            begun, records = 0, 0
        starts.append((split["_file"], split["_block"], begun, records))
        begun, records = split["end"]["_after"][begun], records + split["end"]["_n"][begun]
    begins = spark.createDataFrame(starts, "_file string, _block long, _begun int, _records long")
    state = {name: F.get(f"_{name}", F.col("_begun")) for name in ("before", "after", "n")}
    placed = lines.join(F.broadcast(begins), ["_file", "_block"]).select(
        "value", "_file", "_block", "_line", (state["before"] + state["after"] > 0).alias("_part"),
        (F.col("_records") + state["n"]).alias("_record"))
    whole = placed.where(~F.col("_part") & (line != "")).select("value", "_file", "_record")
    parts = F.array_sort(F.collect_list(F.struct("_block", "_line", "value")))
    joined = placed.where("_part").groupBy("_file", "_record").agg(parts.alias("parts")).select(
        F.array_join(F.col("parts.value"), "\n").alias("value"), "_file", "_record")
    return whole.unionByName(joined).where("_record > 1")


def csv_extract_scan(spark: SparkSession, path: str, schema: StructType, work_dir: str,
                     na_tokens: tuple[str, ...] = NA_TOKENS, order_column: str = "_seq", line_breaks: bool = True,
                     damaged_dir: str | None = None) -> DataFrame:
    """Read a delivered CSV extract: NA tokens become NULL, values are cast to ``schema``, and
    ``order_column`` numbers the rows in file order (files by path, then position in the file).

    The order is built without a global sort of the rows: each input split's
    rows are numbered by their position within the split, and each split is
    offset by the row counts of the splits before it, from a running sum over
    the table of splits (one row per split, so it grows with the input size
    divided by the split size, not with the row count).  The tagged rows and
    the offsets are written to ``work_dir`` so every pass sees the same ids.

    Many tasks read a large file, also if texts hold line breaks; ``line_breaks`` false
    says that none does, and saves looking for them.  A damaged line fails the job, unless ``damaged_dir`` is
    given: then such lines are written there in full (LINE) with their REASON,
    FIELD_COUNT or TYPE, and the rows around them keep their numbers.
    """
    fields = [f for f in schema.fields if f.name != order_column]
    text_schema = StructType([StructField(f.name, StringType(), True) for f in fields])
    options = {**_READ, "mode": "FAILFAST"}
    if damaged_dir is not None:
        text_schema, options = text_schema.add("_misfit", StringType()), {**_READ, "columnNameOfCorruptRecord": "_misfit"}
    if line_breaks and not simple_lines(spark, path):
        columns = ", ".join("`{}` string".format(f.name.replace("`", "``")) for f in text_schema)
        record = F.from_csv("value", columns, options)
        raw = csv_records(spark, path, work_dir).select(record.alias("_row"), "_file", F.lit(0).alias("_block"), F.col("_record").alias("_id")).select(
            "_row.*", "_file", "_block", "_id")
    else:
        raw = spark.read.options(**{**options, "multiLine": "false"}).schema(text_schema).csv(path).select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"))
    # Each cell is looked up and cast once, in a step of its own.
    columns, places = [F.col(f"`{f.name}`") for f in fields], ["_file", "_block", "_id"]
    raw = raw.withColumns({f"_text_{i}": F.when(~c.isin(list(na_tokens)), c) for i, c in enumerate(columns)})
    texts = [F.col(f"_text_{i}") for i in range(len(fields))]
    if damaged_dir is None:
        tagged = raw.select(*(c.cast(f.dataType).alias(f.name) for c, f in zip(texts, fields)), *places)
    else:
        raw = raw.withColumns({f"_value_{i}": c.try_cast(f.dataType) for i, (c, f) in enumerate(zip(texts, fields))})
        values = [F.col(f"_value_{i}") for i in range(len(fields))]
        wrong = reduce(lambda a, b: a | b, (c.isNotNull() & v.isNull() for c, v in zip(texts, values)))
        raw = raw.withColumn("_reason", F.when(F.col("_misfit").isNotNull(), "FIELD_COUNT").when(wrong, "TYPE"))
        line = F.when(F.col("_reason").isNotNull(), F.coalesce("_misfit", F.to_csv(F.struct(*columns), {"nullValue": ""})))
        tagged = raw.select(*(v.alias(f.name) for v, f in zip(values, fields)), "_reason", line.alias("_line"), *places)
    tagged.write.mode("overwrite").parquet(f"{work_dir}/tagged")
    stored = spark.read.parquet(f"{work_dir}/tagged")
    if damaged_dir is not None:
        stored.where("_reason is not null").select(F.col("_reason").alias("REASON"), F.col("_line").alias("LINE")).write.parquet(damaged_dir)
    splits = stored.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first"))
    # Files are offset first, then the splits within each file.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = splits.groupBy("_file").agg(F.sum("n").alias("rows")).select(
        "_file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_before"))
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits.join(files, "_file").select("_file", "_block", (
        F.col("_before") + F.coalesce(F.sum("n").over(in_file), F.lit(0)) - F.col("first")).alias("_shift")).write.mode("overwrite").parquet(f"{work_dir}/offsets")
    offsets = spark.read.parquet(f"{work_dir}/offsets")
    sound = stored if damaged_dir is None else stored.where("_reason is null")
    ordered = sound.join(offsets, ["_file", "_block"]).withColumn(order_column, F.col("_id") + F.col("_shift"))
    return ordered.select(*[f.name for f in schema.fields if f.name in ordered.columns])
