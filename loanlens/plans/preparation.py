"""Turn applicant tables into model-ready matrices.

Fitting happens on training rows only and yields a :class:`FittedPreparation`:
medians and bounds per column, and a table of the values of text columns.  It is
stored next to the matrices and reapplied to any later table.  Text values are
looked up by joins, and a row holds only the places of its own values, so a
column of free text costs no more than its rows.

Encoding rules:

* a string column whose training values (NULL counting as a value) number at
  most two and include no NULL becomes a 0/1 code in code-point order; a value
  outside the training pair fails the job;
* every other string column becomes ``COLUMN_VALUE`` indicators, one per
  observed value, sorted by value, after the numeric columns;
* only features present in both the training and the scoring table are kept;
* NULLs take the training median (mean of the two middle values); columns
  wholly NULL in training are dropped;
* values are scaled by ``(x - lo) / (hi - lo)`` with lo and hi the min and max
  of the integer-truncated imputed training values (``hi == lo`` divides by 1);
  there is no clipping.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.functions.expressions import qcol
from loanlens.operators.ordered import placed_in_groups, stored
from loanlens.operators.statistics import approx_medians, exact_medians, long_medians, melt

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Numeric application columns used by the single-table models and profiles, in table order.
APPLICATION_NUMERIC = ("CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                       "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
                       "REGION_RATING_CLIENT", "HOUR_APPR_PROCESS_START", "FLAG_DOCUMENT_3")

#: Trees split on a text value if at least one training row in so many has it.
COMMON_SHARE = 1000


def string_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL, "SPLIT")) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, StringType) and f.name not in exclude]


def level_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null values of each string column: (COLUMN, LEVEL)."""
    return melt(df, [], [(c, qcol(c)) for c in cols], "COLUMN", "LEVEL").where("LEVEL is not null").distinct()


def binary_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """The values of the string columns that have at most two and no NULL, found without listing any others."""
    if not cols:
        return {}
    ends = df.agg(*[f(qcol(c)).alias(f"{name}_{i}") for i, c in enumerate(cols)
                    for name, f in (("lo", F.min), ("hi", F.max))]).first()
    other = df.agg(*[F.bool_or(~F.coalesce(qcol(c).isin(ends[f"lo_{i}"], ends[f"hi_{i}"]), F.lit(False))).alias(f"o_{i}")
                     for i, c in enumerate(cols)]).first()
    return {c: sorted({ends[f"lo_{i}"], ends[f"hi_{i}"]}) for i, c in enumerate(cols) if other[f"o_{i}"] is False}


def binary_code(c: str, values: list[str]) -> Column:
    """0/1 code of a binary column; a value outside the training values fails the job."""
    expr = F.when(qcol(c) == F.lit(values[0]), F.lit(0))
    if len(values) > 1:
        expr = expr.when(qcol(c) == F.lit(values[1]), F.lit(1))
    message = F.concat(F.lit(f"value of {c} not seen in training: "), F.coalesce(qcol(c), F.lit("NULL")))
    return expr.otherwise(F.raise_error(message)).cast("long")


@dataclass
class FittedPreparation:
    """Everything learned from training rows.

    ``plain`` are the numeric and binary columns, each one feature, with their
    medians and bounds.  The text columns in ``groups`` have one indicator per
    value; the values stay in the table ``levels`` (COLUMN, LEVEL, PLACE from 0), so a
    column may have any number of them.  Trees hold every row in full, so they only
    split on common values, which have a SPLIT_PLACE among their like.
    """

    plain: list[str]
    binary: dict[str, list[str]]
    medians: dict[str, float]
    lows: dict[str, float]
    highs: dict[str, float]
    #: Text columns and how many indicators each has.
    groups: dict[str, int]
    #: How many of them are for common values.
    common: dict[str, int]
    levels: DataFrame

    @property
    def width(self) -> int:
        return len(self.plain) + sum(self.groups.values())

    def value(self, c: str) -> Column:
        """A plain column as a number, with NULLs filled."""
        x = (binary_code(c, self.binary[c]) if c in self.binary else qcol(c)).cast("double")
        return F.coalesce(x, F.lit(self.medians[c])) if c in self.medians else x

    def transform(self, df: DataFrame, keep: tuple[str, ...] = (KEY, LABEL, "SPLIT")) -> DataFrame:
        """Key columns, ``features`` (scaled values of the plain columns), ``places`` and ``split_places``.

        The last two have an entry per text column: which of its indicators is 1, NULL for none.
        An indicator needs no scaling: no value of such a column is on every training row.
        """
        rows = df
        for i, c in enumerate(self.groups):
            known = self.levels.where(F.col("COLUMN") == c).select(F.col("LEVEL").alias(f"_level_{i}"), F.col("PLACE").alias(f"_place_{i}"),
                                                                        F.col("SPLIT_PLACE").alias(f"_split_{i}"))
            rows = rows.join(known, qcol(c) == F.col(f"_level_{i}"), "left")
        scaled = [(self.value(c) - F.lit(self.lows[c])) / F.lit((self.highs[c] - self.lows[c]) or 1.0) for c in self.plain]
        places = [F.array(*[F.col(f"_{name}_{i}") for i in range(len(self.groups))]).cast("array<int>") for name in ("place", "split")]
        return rows.select(*[qcol(c) for c in keep if c in df.columns], F.array(*scaled).cast("array<double>").alias("features"),
                           places[0].alias("places"), places[1].alias("split_places"))

    def feature_table(self) -> DataFrame:
        """(POSITION from 0, SPLIT_POSITION, FEATURE, SOURCE): all features in order, with the column each is made from.

        SPLIT_POSITION is the place in the vector that trees read, NULL for rare text values.
        """
        spark, starts, start, split_start = self.levels.sparkSession, [], len(self.plain), len(self.plain)
        for c, size in self.groups.items():
            starts.append((c, start, split_start))
            start, split_start = start + size, split_start + self.common[c]
        plain = spark.createDataFrame([(i, i, c, c) for i, c in enumerate(self.plain)],
                                      "POSITION long, SPLIT_POSITION long, FEATURE string, SOURCE string")
        offsets = spark.createDataFrame(starts, "COLUMN string, START long, SPLIT_START long")  # one row per text column
        return plain.unionByName(self.levels.join(F.broadcast(offsets), "COLUMN").select(
            (F.col("START") + F.col("PLACE")).alias("POSITION"), (F.col("SPLIT_START") + F.col("SPLIT_PLACE")).alias("SPLIT_POSITION"),
            F.concat_ws("_", "COLUMN", "LEVEL").alias("FEATURE"), F.col("COLUMN").alias("SOURCE")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the statistics of the columns (JSON text) and the table of text values."""
        spec = {k: v for k, v in vars(self).items() if k != "levels"}
        spark.createDataFrame([(json.dumps(spec),)], "spec string").coalesce(1).write.mode("overwrite").parquet(f"{path}/spec")
        self.levels.write.mode("overwrite").parquet(f"{path}/levels")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedPreparation":
        spec = json.loads(spark.read.parquet(f"{path}/spec").first()["spec"])
        return FittedPreparation(**spec, levels=spark.read.parquet(f"{path}/levels"))


def shared_levels(train: DataFrame, test: DataFrame | None, cols: list[str]) -> DataFrame:
    """(COLUMN, LEVEL, PLACE): the values of each text column found in both tables, numbered from 0 by code point."""
    levels = level_table(train, cols)
    if test is not None:
        levels = levels.intersect(level_table(test, cols))
    return placed_in_groups(levels, "COLUMN", "LEVEL", "PLACE")


def with_split_places(levels: DataFrame, train: DataFrame, cols: list[str]) -> DataFrame:
    """Number the values of each column that at least one training row in COMMON_SHARE has: SPLIT_PLACE from 0, else NULL."""
    held = melt(train, [], [(c, qcol(c)) for c in cols], "COLUMN", "LEVEL").groupBy("COLUMN", "LEVEL").count()
    often = held.where(F.col("count") * COMMON_SHARE >= train.count()).join(levels, ["COLUMN", "LEVEL"], "left_semi")
    place = F.row_number().over(Window.partitionBy("COLUMN").orderBy("LEVEL")) - 1  # COMMON_SHARE rows per column at most
    return levels.join(often.select("COLUMN", "LEVEL", place.cast("long").alias("SPLIT_PLACE")), ["COLUMN", "LEVEL"], "left")


def fit_preparation(train: DataFrame, test: DataFrame | None = None, approximate: bool = False) -> FittedPreparation:
    """Fit encodings, medians and bounds on ``train``; ``test`` only decides which features are kept.

    One narrow aggregate over melted (feature, value) rows profiles the plain
    columns; each numeric one gets a median to fill NULLs with.  Test rows never
    enter a statistic.
    """
    texts = string_columns(train)
    binary = binary_levels(train, texts)
    both = [c for c in train.columns if c not in (KEY, LABEL, "SPLIT") and (test is None or c in test.columns)]
    plain, grouped = [c for c in both if c not in texts or c in binary], [c for c in both if c in texts and c not in binary]
    values = {c: (binary_code(c, binary[c]) if c in binary else qcol(c)).cast("double") for c in plain}
    profile = {r["FEATURE"]: r for r in melt(train, [], [*values.items()]).groupBy("FEATURE").agg(
        F.count("VALUE").alias("n"), F.count(F.lit(1)).alias("rows"), F.min("VALUE").alias("lo"),
        F.max("VALUE").alias("hi")).collect()} if plain else {}
    plain = [c for c in plain if c in profile and profile[c]["n"] > 0]
    # Later tables may lack values where these two have them all, so every numeric feature gets a median.
    numeric = [(c, values[c]) for c in plain if c not in binary]
    numbers = melt(train, [], numeric) if numeric else None
    if numbers is None:
        medians = {}
    elif approximate:
        medians = {r["FEATURE"]: r["m"] for r in numbers.groupBy("FEATURE").agg(
            F.percentile_approx("VALUE", 0.5, 10000).alias("m")).collect()}
    else:
        medians = long_medians(numbers)
    lows, highs = {}, {}
    for c in plain:
        found, ends = profile[c], [profile[c]["lo"], profile[c]["hi"]]
        if found["n"] < found["rows"]:
            ends.append(medians[c])
        lows[c], highs[c] = float(math.trunc(min(ends))), float(math.trunc(max(ends)))
    if grouped:
        levels = stored(with_split_places(shared_levels(train, test, grouped), train, grouped), "levels")
    else:
        levels = train.sparkSession.createDataFrame([], "COLUMN string, LEVEL string, PLACE long, SPLIT_PLACE long")
    sizes = {r["COLUMN"]: r for r in levels.groupBy("COLUMN").agg(
        F.count("*").alias("values"), F.count("SPLIT_PLACE").alias("common")).collect()}  # one row per column
    grouped = [c for c in grouped if c in sizes]
    prep = FittedPreparation(plain, {c: v for c, v in binary.items() if c in plain}, medians, lows, highs,
                             {c: sizes[c]["values"] for c in grouped}, {c: sizes[c]["common"] for c in grouped}, levels)
    clash = prep.feature_table().groupBy("FEATURE").count().where("count > 1").first()
    if clash:
        raise ValueError(f"encoded feature names collide ({clash['FEATURE']}); rename the clashing columns")
    return prep


def long_matrix(matrix: DataFrame, prep: FittedPreparation, ids: list[str]) -> DataFrame:
    """One row per row of ``matrix`` and feature, also for indicators that are 0."""
    def indicators(group: int, size: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda p: p.eqNullSafe(F.get("places", F.lit(group))).cast("double"))

    values = F.concat("features", *(indicators(i, size) for i, size in enumerate(prep.groups.values())))
    return (matrix.select(*ids, F.posexplode(values).alias("POSITION", "VALUE")).join(prep.feature_table(), "POSITION")
            .select(*ids, "FEATURE", "VALUE"))


def stacked(train: DataFrame, test: DataFrame, cols: list[str]) -> DataFrame:
    """Key, SPLIT and ``cols`` of both tables, one row per applicant."""
    pick = [KEY, *cols]
    return (train.select(*[qcol(c) for c in pick]).withColumn("SPLIT", F.lit("train"))
            .unionByName(test.select(*[qcol(c) for c in pick]).withColumn("SPLIT", F.lit("test"))))


def binary_codes(train: DataFrame, test: DataFrame) -> DataFrame:
    """(SK_ID_CURR, COLUMN_NAME, CODE) for every applicant and binary string column."""
    binary = binary_levels(train, string_columns(train))
    return melt(stacked(train, test, list(binary)), [KEY], [(c, binary_code(c, values)) for c, values in binary.items()], "COLUMN_NAME", "CODE")


def one_hot_indicators(train: DataFrame, test: DataFrame) -> DataFrame:
    """(SK_ID_CURR, SPLIT, FEATURE, VALUE) over each table's own observed levels of non-binary columns."""
    binary, parts = binary_levels(train, string_columns(train)), []
    for split, df in (("train", train), ("test", test)):
        cols = [c for c in string_columns(df) if c not in binary]
        values = melt(df.withColumn("SPLIT", F.lit(split)), [KEY, "SPLIT"], [(c, qcol(c)) for c in cols], "COLUMN", "HELD")
        parts.append(values.join(level_table(df, cols), "COLUMN").select(
            KEY, "SPLIT", F.concat_ws("_", "COLUMN", "LEVEL").alias("FEATURE"),
            F.col("HELD").eqNullSafe(F.col("LEVEL")).cast("long").alias("VALUE")))
    return parts[0].unionByName(parts[1])


def aligned_columns(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """(FEATURE, POSITION): encoded features present in both tables, 1-based in training order."""
    texts = string_columns(train)
    binary = binary_levels(train, texts)
    plain = [c for c in train.columns if c not in (KEY, LABEL, "SPLIT") and c in test.columns and (c not in texts or c in binary)]
    grouped = [c for c in texts if c not in binary and c in test.columns]
    shared = shared_levels(train, test, grouped)
    counts = {r["COLUMN"]: r["count"] for r in shared.groupBy("COLUMN").count().collect()}  # one row per column
    before, total = [], len(plain)
    for c in grouped:
        before.append((c, total))
        total += counts.get(c, 0)
    first = spark.createDataFrame([(c, i + 1) for i, c in enumerate(plain)], "FEATURE string, POSITION long")
    offsets = spark.createDataFrame(before, "COLUMN string, BEFORE long")
    return first.unionByName(shared.join(F.broadcast(offsets), "COLUMN").select(
        F.concat_ws("_", "COLUMN", "LEVEL").alias("FEATURE"), (F.col("PLACE") + F.col("BEFORE") + 1).alias("POSITION")))


def label_and_features(train: DataFrame, cols: tuple[str, ...] = APPLICATION_NUMERIC) -> DataFrame:
    """(SK_ID_CURR, LABEL, FEATURES): the label as a double and an ordered feature array, NULLs kept."""
    return train.select(KEY, F.col(LABEL).cast("double").alias("LABEL"),
                        F.array(*[qcol(c).cast("double") for c in cols]).alias("FEATURES"))


def _numeric_fill(train: DataFrame, approximate: bool) -> tuple[list[str], dict[str, float]]:
    cols = numeric_columns(train)
    median_of = approx_medians if approximate else exact_medians
    medians = median_of(train, cols)
    kept = [c for c in cols if medians.get(c) is not None]
    return kept, {c: medians[c] for c in kept}


def imputed_values(train: DataFrame, test: DataFrame, approximate: bool = False) -> DataFrame:
    """(SK_ID_CURR, FEATURE, VALUE): numeric application values with NULLs filled by the training median."""
    cols, medians = _numeric_fill(train, approximate)
    both = stacked(train, test, cols)
    return melt(both, [KEY], [(c, F.coalesce(qcol(c).cast("double"), F.lit(medians[c]))) for c in cols])


def scaled_columns(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Both tables stacked, and each numeric column imputed and scaled by bounds of truncated training values."""
    cols, medians = _numeric_fill(train, False)
    filled = {c: F.coalesce(qcol(c).cast("double"), F.lit(medians[c])) for c in cols}
    bounds = train.agg(*[F.min(e.try_cast("long")).alias(f"lo_{i}")
                         for i, e in enumerate(filled.values())],
                       *[F.max(e.try_cast("long")).alias(f"hi_{i}") for i, e in enumerate(filled.values())]).first()
    pairs = []
    for i, c in enumerate(cols):
        lo, hi = float(bounds[f"lo_{i}"]), float(bounds[f"hi_{i}"])
        span = hi - lo if hi != lo else 1.0
        pairs.append((c, (filled[c] - F.lit(lo)) / F.lit(span)))
    return stacked(train, test, cols), pairs


def min_max_scaled(train: DataFrame, test: DataFrame) -> DataFrame:
    """(SK_ID_CURR, FEATURE, VALUE): imputed values scaled by bounds of truncated training values."""
    rows, pairs = scaled_columns(train, test)
    return melt(rows, [KEY], pairs)


# Equivalent SQL (DuckDB) for the application-column jobs over APPLICATION_NUMERIC.
SPLIT_LABEL_SQL = ("SELECT SK_ID_CURR, CAST(TARGET AS DOUBLE) AS LABEL, ["
                   + ", ".join(f"CAST({c} AS DOUBLE)" for c in APPLICATION_NUMERIC)
                   + "] AS FEATURES FROM application_train")

LABEL_ONE_HOT_SQL = """
SELECT SK_ID_CURR, [CASE WHEN TARGET = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN TARGET = 1 THEN 1.0 ELSE 0.0 END]
  AS LABEL_VECTOR
FROM application_train
"""

_MEDIANS_CTE = ("WITH m AS (SELECT " + ", ".join(f"median({c}) AS {c}" for c in APPLICATION_NUMERIC)
                + " FROM application_train), u AS (SELECT SK_ID_CURR, " + ", ".join(APPLICATION_NUMERIC)
                + " FROM application_train UNION ALL SELECT SK_ID_CURR, " + ", ".join(APPLICATION_NUMERIC)
                + " FROM application_test), f AS (SELECT u.SK_ID_CURR, "
                + ", ".join(f"CAST(coalesce(u.{c}, m.{c}) AS DOUBLE) AS {c}" for c in APPLICATION_NUMERIC)
                + " FROM u, m)")

MEDIAN_IMPUTE_SQL = _MEDIANS_CTE + """
SELECT SK_ID_CURR, FEATURE, VALUE FROM (UNPIVOT f ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME FEATURE VALUE VALUE)
"""

MIN_MAX_SCALE_SQL = _MEDIANS_CTE + """,
l AS (SELECT SK_ID_CURR, FEATURE, VALUE FROM (UNPIVOT f ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME FEATURE VALUE VALUE)),
b AS (SELECT FEATURE, min(trunc(VALUE)) AS lo, max(trunc(VALUE)) AS hi FROM l
      WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train) GROUP BY FEATURE)
SELECT l.SK_ID_CURR, l.FEATURE,
  (l.VALUE - b.lo) / CASE WHEN b.hi = b.lo THEN 1.0 ELSE b.hi - b.lo END AS VALUE
FROM l JOIN b ON l.FEATURE = b.FEATURE
"""
