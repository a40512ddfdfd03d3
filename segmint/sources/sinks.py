"""Sinks for reports and the labelled table, and readers for what they wrote.

Writes replace earlier content (`mode("overwrite")`), so a re-run after a stop
leaves each output complete exactly once. Small reports are written as one file;
the labelled table is written by all tasks in parallel, never through one task.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("csv", "parquet")
MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown report format {fmt!r}; choose one of {', '.join(FORMATS)}")
    return fmt


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"unknown write mode {mode!r}; choose one of {', '.join(MODES)}")
    return mode


def write_report(report: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a small report as exactly one file (CSV with a header, or Parquet)."""
    writer = report.coalesce(1).write.mode(check_mode(mode))
    if check_format(fmt) == "csv":
        writer.option("header", True).option("nullValue", "").option("emptyValue", "").csv(path)
    else:
        writer.parquet(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read a report back with its declared schema (an empty CSV field reads as NULL)."""
    if check_format(fmt) == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def write_report_set(reports: Mapping[str, DataFrame], folder: str, fmt: str = "parquet",
                     mode: str = "overwrite") -> dict[str, str]:
    """Write each named report into its own sub-folder of `folder`; return the paths."""
    paths = {}
    for name, report in reports.items():
        paths[name] = posixpath.join(folder, name)
        write_report(report, paths[name], fmt, mode)
    return paths


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet in parallel, replacing any earlier content."""
    df.write.mode("overwrite").parquet(path)
