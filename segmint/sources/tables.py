"""Readers for the KPI extract and the saved-model tables.

Schemas come from the Parquet footers. Readers only check names and project;
Catalyst pushes the projection into the scan, so unused columns are never read.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmint import spec


class MissingColumnsError(ValueError):
    """Raised before any job starts when a table lacks required columns."""


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    have = set(df.columns)
    return sorted(c for c in required if c not in have)


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Fail, naming the columns, if any required column is absent (schema only, no job)."""
    lacking = missing_columns(df, required)
    if lacking:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(lacking)}")


def scan_kpis(df: DataFrame) -> DataFrame:
    """Keep the 21 required KPI columns with their stored types; fail if one is absent."""
    require_columns(df, spec.REQUIRED_COLUMNS, "KPI extract")
    return df.select(*spec.REQUIRED_COLUMNS)


def read_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Read a KPI extract from a Parquet file or folder, keeping the required columns."""
    return scan_kpis(spark.read.parquet(path))
