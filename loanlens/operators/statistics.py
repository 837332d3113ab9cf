"""Column statistics that stay exact (or bounded in error) at any table size.

An exact median by ``percentile`` keeps every distinct value of a column in one
aggregation buffer.  :func:`exact_medians` instead narrows each column to a
thin band around the middle rank with an approximate sketch, then counts
exactly inside the band, so only a few thousandths of the values are ever
counted; the band is cut into cells and only the cells holding the middle ranks
are sorted.  It widens the band if the sketch missed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.expressions import qcol
from loanlens.operators.ordered import stored


def to_long(df: DataFrame, ids: list[str], cols: Iterable[str], feature: str = "FEATURE",
            value: str = "VALUE") -> DataFrame:
    """One row per id and column: (ids..., FEATURE, VALUE as double)."""
    cols = list(cols)
    casted = df.select(*[qcol(i) for i in ids], *[qcol(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(ids, cols, feature, value)


# Equal-width cells a median band is cut into.
BAND_CELLS = 4096


def _covers(k):
    """True on the band row whose cumulative count range holds the 0-based rank ``k``."""
    return (F.col("_from") <= k) & (k < F.col("_upto"))


def _median_pass(vals: DataFrame, keys: list[str], accuracy: int, margin: float) -> DataFrame:
    """One banded pass: (keys..., MEDIAN, N); MEDIAN is NULL where the band missed a middle rank."""
    lo_q, hi_q = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_q"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    sketch = sketch.select(*keys, "_n",
                           (F.col("_min") if lo_q <= 0.0 else F.col("_q")[0]).alias("_lo"),
                           (F.col("_max") if hi_q >= 1.0 else F.col("_q")[1]).alias("_hi"))
    # A sketch's merge order can differ between recomputations, so the band is fixed once: it is one
    # row per group (per column), bounded by the schema width, and then broadcast as a literal table.
    found = sketch.collect()
    band = vals.sparkSession.createDataFrame(found, sketch.schema)
    tagged = vals.join(F.broadcast(band), keys)
    # One pass over the values counts each one inside the band, and all below it together as NULL.
    counted = stored(tagged.where(F.col("_v") <= F.col("_hi"))
                     .groupBy(*keys, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v"))
                     .agg(F.count(F.lit(1)).alias("_c")), "median-bands")
    below = counted.groupBy(*keys).agg(F.sum(F.when(F.col("_v").isNull(), F.col("_c")).otherwise(0)).alias("_below"))
    info = below.join(band, keys)
    inside = counted.where(F.col("_v").isNotNull()).join(F.broadcast(info), keys)
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    # Only the cells holding a middle rank are ranked value by value.
    width = F.col("_hi") - F.col("_lo")
    cell = F.when((width > 0) & (width < F.lit(float("inf"))),
                  F.least(F.floor((F.col("_v") - F.col("_lo")) / width * BAND_CELLS), F.lit(BAND_CELLS - 1)))
    inside = inside.withColumn("_cell", F.coalesce(cell, F.lit(0)).cast("long"))
    by_cell = Window.partitionBy(*keys).orderBy("_cell")
    cells = (inside.groupBy(*keys, "_cell")
             .agg(F.sum("_c").alias("_cc"), F.first("_below").alias("_below"), F.first("_n").alias("_n"))
             .withColumn("_upto", F.col("_below") + F.sum("_cc").over(
                 by_cell.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_from", F.col("_upto") - F.col("_cc")))
    hit = cells.where(_covers(k1) | _covers(k2)).select(*keys, "_cell", F.col("_from").alias("_cell_from"))
    by_value = Window.partitionBy(*keys, "_cell").orderBy("_v")
    ranked = inside.join(F.broadcast(hit), [*keys, "_cell"]).withColumn(
        "_upto", F.col("_cell_from") + F.sum("_c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("_from", F.col("_upto") - F.col("_c"))
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(_covers(k1), F.col("_v"))).alias("_m1"),
        F.max(F.when(_covers(k2), F.col("_v"))).alias("_m2"))
    return band.select(*keys, "_n").join(picked, keys, "left").select(
        *keys, ((F.col("_m1") + F.col("_m2")) / 2).alias("MEDIAN"), F.col("_n").alias("N"))


def _non_null(long_df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return long_df.where(qcol(value).isNotNull()).select(*keys, qcol(value).alias("_v"))


def long_median_frame(long_df: DataFrame, keys: list[str], value: str = "VALUE",
                      accuracy: int = 10000) -> DataFrame:
    """Exact median of ``value`` per ``keys`` group, as a DataFrame (keys..., MEDIAN, N).

    The median of an even count is the mean of the two middle values.  Groups
    without a non-null value have no row.  If the sketch's band misses a middle
    rank (it should not), the band is widened until it covers everything.
    """
    vals = _non_null(long_df, keys, value)
    margin = 4.0 / accuracy
    while True:
        result = _median_pass(vals, keys, accuracy, margin)
        found = result.collect()  # one row per group
        if margin >= 0.5 or all(r["MEDIAN"] is not None for r in found):
            return vals.sparkSession.createDataFrame(found, result.schema)
        margin = min(0.5, margin * 16)


def long_medians(long_df: DataFrame, key: str = "FEATURE", value: str = "VALUE",
                 accuracy: int = 10000) -> dict:
    """Exact medians per ``key`` value, collected; groups the band missed are recomputed wider."""
    vals = _non_null(long_df, [key], value)
    out: dict = {}
    margin, todo = 4.0 / accuracy, None
    while True:
        part = vals if todo is None else vals.where(F.col(key).isin(todo))
        rows = _median_pass(part, [key], accuracy, margin).collect()
        todo = [r[key] for r in rows if r["MEDIAN"] is None]
        out.update({r[key]: r["MEDIAN"] for r in rows if r["MEDIAN"] is not None})
        if not todo or margin >= 0.5:
            return out
        margin = min(0.5, margin * 16)


def exact_medians(df: DataFrame, cols: Iterable[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact median of each column's non-null values, collected as a small dict."""
    cols = list(cols)
    if not cols:
        return {}
    found = long_medians(to_long(df, [], cols), accuracy=accuracy)
    return {c: found.get(c) for c in cols}


def approx_medians(df: DataFrame, cols: Iterable[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Approximate medians (rank error at most ``1 / accuracy`` of the count), one pass."""
    cols = list(cols)
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(qcol(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def melt(df: DataFrame, ids: list[str], pairs: list[tuple[str, "F.Column"]], name: str = "FEATURE",
         value: str = "VALUE") -> DataFrame:
    """One row per id row and (name, expression) pair.

    Names are carried as data, so they may hold any text (spaces, dots, names
    that differ only by case) without clashing as column names.
    """
    packed = F.array(*[F.struct(F.lit(n).alias(name), e.alias(value)) for n, e in pairs])
    return df.select(*[qcol(i) for i in ids], F.inline(packed))
