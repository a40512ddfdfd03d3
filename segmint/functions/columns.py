"""Scalar column expressions used by the preparation steps.

All helpers return `Column` expressions built from `pyspark.sql.functions`, so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def missing(c: Column | str, dtype: DataType) -> Column:
    """True where a value is NULL, or NaN for floating columns."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def present(c: Column | str, dtype: DataType) -> Column:
    """The value where it is neither NULL nor NaN, else NULL (for aggregates that skip missing)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c) if is_floating(dtype) else c


def fill_missing(c: Column | str, dtype: DataType, value) -> Column:
    """Replace NULL (and NaN in floating columns) by a literal, keeping the column type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(missing(c, dtype), F.lit(value).cast(dtype)).otherwise(c)


def recode(c: Column | str, old, new) -> Column:
    """`new` where the value equals `old`; every other value, NULL included, passes through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, 0.0 where the quotient is undefined (x / 0 or NULL)."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))


def equality_flag(c: Column | str, value) -> Column:
    """1 where the value equals `value`, 0 otherwise (NULL included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def ln1p(c: Column | str) -> Column:
    """ln(x + 1) as double: NULL for NULL and for x <= -1, NaN for NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return F.ln(c.cast("double") + F.lit(1.0))


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c) if isinstance(c, str) else c) / F.lit(86400)).cast("int"))


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(c), "month")


def zero_if_missing(c: Column | str) -> Column:
    """A double value with NULL and NaN replaced by 0.0."""
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
