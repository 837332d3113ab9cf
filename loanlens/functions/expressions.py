"""Scalar column expressions shared by the feature jobs.

All builders return JVM-side Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Reference a column whose name may hold dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _c(c: Column | str) -> Column:
    return qcol(c) if isinstance(c, str) else c


def flag_not_equal(c: Column | str, value) -> Column:
    """1 unless the value equals ``value`` exactly; a missing value gives 1."""
    return F.when(_c(c).eqNullSafe(F.lit(value)), 0).otherwise(1)


def flag_not_negative(c: Column | str) -> Column:
    """0 when the value is below zero, else 1; a missing value gives 1."""
    return F.when(_c(c) < 0, 0).otherwise(1)


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0, absolute: bool = False,
               default: float | None = 0.0) -> Column:
    """``scale * num / den``; a zero or missing denominator gives ``default``."""
    ratio = F.try_divide(F.lit(scale) * _c(num), _c(den))
    if absolute:
        ratio = F.abs(ratio)
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def replace_infinite(c: Column | str, value: float = 0.0) -> Column:
    """Replace positive or negative infinity (and NaN) by ``value``."""
    x = _c(c)
    bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(value)).otherwise(x)
