"""Null-safe column expressions for cleaning and transforming features.

Each helper returns a ``Column`` so whole stages fuse into one projection
inside whole-stage code generation.  ``least``/``greatest`` are avoided on
purpose: they skip nulls, so ``least(NULL, 10)`` would invent a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

INF = float("inf")


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clean_col(df: DataFrame, name: str) -> Column:
    """The column with NaN read as NULL when it is floating point."""
    c = F.col(name)
    return nan_to_null(c) if is_floating(df, name) else c


def quoted(name: str) -> str:
    """A column name that Spark takes as it is, whatever signs it holds."""
    return "`" + name.replace("`", "``") + "`"


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is NULL or, for floating columns, NaN."""
    c = F.col(quoted(name))
    return (c.isNull() | F.isnan(c)) if is_floating(df, name) else c.isNull()


def cap(c: Column, side: str, limit) -> Column:
    """One-sided cap; NULL stays NULL (NaN must already be NULL)."""
    if side == "upper":
        return F.when(c > F.lit(limit), F.lit(limit)).otherwise(c)
    if side == "lower":
        return F.when(c < F.lit(limit), F.lit(limit)).otherwise(c)
    raise ValueError(f"cap side must be 'upper' or 'lower', not {side!r}")


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]``; NULL stays NULL."""
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def log1p_pos(c: Column) -> Column:
    """``ln(1 + max(x, 0))``; NULL stays NULL."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double")))


def standardize(c: Column, mean: float, scale: float) -> Column:
    """``(x - mean) / scale`` with a scale of 0 read as 1."""
    s = 1.0 if scale is None or scale == 0 else float(scale)
    return (c.cast("double") - F.lit(float(mean))) / F.lit(s)


def finite_or_zero(c: Column) -> Column:
    """NULL, NaN, +inf and -inf become 0.0; other values are kept as double."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(INF)), F.lit(0.0)).otherwise(d)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
