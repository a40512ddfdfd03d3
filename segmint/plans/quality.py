"""Jobs that check the KPI extract: input check, repeated keys, NULL-key quarantine, value profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint import spec
from segmint.operators import quality
from segmint.session import result_dir
from segmint.sources.sinks import write_table
from segmint.sources.tables import read_table

KPI_COLUMNS = spec.EXTRACT_COLUMNS[1:]


def input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, NULL keys, distinct and repeated keys, repeated rows, missing columns."""
    return quality.input_check(read_table(spark, data_dir, "subscriber_kpis"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that occur in more than one row, with their row and distinct-row counts."""
    return quality.duplicate_keys(read_table(spark, data_dir, "subscriber_kpis"))


def quarantine_null_keys(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the rows without a key to a quarantine folder (replacing it) and read them back."""
    folder = folder or result_dir(spark, data_dir, "quarantine", "null_keys")
    extract = read_table(spark, data_dir, "subscriber_kpis")
    write_table(quality.null_key_rows(extract), folder)
    return spark.read.parquet(folder)


def kpi_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN, zero, negative and log-breaking counts and the range of every KPI column."""
    extract = read_table(spark, data_dir, "subscriber_kpis")
    return quality.quality_profile(extract, [c for c in extract.columns if c != spec.KEY])


# ---------------------------------------------------------------- reference SQL

_ALL = ", ".join(spec.EXTRACT_COLUMNS)

INPUT_CHECK_SQL = f"""
WITH per_key AS (
  SELECT user_id, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT {_ALL}, count(*) AS n FROM subscriber_kpis GROUP BY ALL) GROUP BY user_id
)
SELECT CAST(sum(rows) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN user_id IS NULL THEN rows END), 0) AS BIGINT) AS null_keys,
       count(user_id) AS distinct_keys,
       count(CASE WHEN user_id IS NOT NULL AND rows > 1 THEN 1 END) AS repeated_keys,
       CAST(sum(rows) - sum(distinct_rows) AS BIGINT) AS repeated_rows,
       CAST([] AS VARCHAR[]) AS missing_columns
FROM per_key
"""

DUPLICATE_KEYS_SQL = f"""
SELECT user_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT {_ALL}, count(*) AS n FROM subscriber_kpis GROUP BY ALL)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(n) > 1
"""

QUARANTINE_NULL_KEYS_SQL = f"SELECT {_ALL} FROM subscriber_kpis WHERE user_id IS NULL"


def _quality_sql() -> str:
    parts = []
    for c in KPI_COLUMNS:
        floating = c not in spec.INTEGER_KPIS
        nan = f"isnan({c})" if floating else "FALSE"
        v = f"CASE WHEN {nan} THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {nan}) AS nans, count(*) FILTER (WHERE {v} = 0) AS zeros, "
            f"count(*) FILTER (WHERE {v} < 0) AS negatives, count(*) FILTER (WHERE {v} <= -1) AS below_log, "
            f"min({v}) AS min_value, max({v}) AS max_value FROM subscriber_kpis")
    return "\nUNION ALL\n".join(parts)


KPI_QUALITY_PROFILE_SQL = _quality_sql()
