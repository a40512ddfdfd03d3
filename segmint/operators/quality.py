"""Checks of a KPI extract before segmentation: counts, bad keys, repeats, value ranges.

Repeats are counted in two aggregates: distinct rows with their multiplicity
(shuffled on all columns, so a hot key spreads over many tasks), then per key
(map-side combine reduces a hot key to one row per task). No step holds a whole
key group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions.columns import is_floating
from segmint.sources.tables import missing_columns


def distinct_rows_per_key(df: DataFrame, key: str = spec.KEY) -> DataFrame:
    """(key, rows, distinct_rows) for every key value, NULL included.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(key).agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def input_check(df: DataFrame, required: Sequence[str] = spec.REQUIRED_COLUMNS,
                key: str = spec.KEY) -> DataFrame:
    """One row: rows, null_keys, distinct_keys, repeated_keys, repeated_rows, missing_columns.

    Reports only; it does not fail on bad data.
    """
    lacking = missing_columns(df, required)
    if key not in df.columns:
        raise ValueError(f"input has no key column {key!r}")
    per_key = distinct_rows_per_key(df, key)
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(k).alias("distinct_keys"),
        F.count(F.when(k.isNotNull() & (F.col("rows") > 1), 1)).alias("repeated_keys"),
        F.coalesce(F.sum("rows") - F.sum("distinct_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
    ).select("*", F.array(*[F.lit(c) for c in lacking]).cast("array<string>").alias("missing_columns"))


def duplicate_keys(df: DataFrame, key: str = spec.KEY) -> DataFrame:
    """Keys (not NULL) that occur in more than one row: rows and distinct rows per key."""
    return (distinct_rows_per_key(df, key)
            .where(F.col(key).isNotNull() & (F.col("rows") > 1))
            .select(key, F.col("rows").cast("long"), F.col("distinct_rows").cast("long")))


def null_key_rows(df: DataFrame, key: str = spec.KEY) -> DataFrame:
    """The rows without a key, unchanged."""
    return df.where(F.col(key).isNull())


def quality_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: nulls, nans, zeros, negatives, below_log (<= -1), min and max as double.

    One aggregate computes every count for every column; `inline` turns the
    single result row into one row per column.
    """
    aggs, rows = [], []
    for i, c in enumerate(columns):
        col, dtype = F.col(c), df.schema[c].dataType
        nan = F.isnan(col) if is_floating(dtype) else F.lit(False)
        value = F.when(~nan, col.cast("double")) if is_floating(dtype) else col.cast("double")
        aggs += [F.count(F.when(col.isNull(), 1)).alias(f"nulls{i}"),
                 F.count(F.when(nan, 1)).alias(f"nans{i}"),
                 F.count(F.when(value == 0, 1)).alias(f"zeros{i}"),
                 F.count(F.when(value < 0, 1)).alias(f"neg{i}"),
                 F.count(F.when(value <= -1, 1)).alias(f"blog{i}"),
                 F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
        rows.append(F.struct(F.lit(c).alias("column"), F.col(f"nulls{i}").alias("nulls"),
                             F.col(f"nans{i}").alias("nans"), F.col(f"zeros{i}").alias("zeros"),
                             F.col(f"neg{i}").alias("negatives"), F.col(f"blog{i}").alias("below_log"),
                             F.col(f"min{i}").alias("min_value"), F.col(f"max{i}").alias("max_value")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
