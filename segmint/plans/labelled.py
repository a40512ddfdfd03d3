"""Jobs over stored segment labels: current labels, the labelled table and its reports and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators import labels as lab
from segmint.operators import prepare as prep
from segmint.operators import reports
from segmint.plans.common import kpis, selected
from segmint.plans.preparation import PREPARED_CTE
from segmint.session import result_dir
from segmint.sources import sinks
from segmint.sources.tables import read_table

LABEL_TYPES = ", ".join(f"{c} int" for c in spec.LABELS)


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest kept label row per subscriber."""
    return lab.current_labels(read_table(spark, data_dir, "segment_labels"))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected rows (prepared, before the log) with their current stored labels."""
    labels = current_labels(spark, data_dir).drop("labelled_at")
    return lab.attach_labels(selected(kpis(spark, data_dir)), labels)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cluster_sizes(attach_labels(spark, data_dir))


def cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_counts(attach_labels(spark, data_dir))


def cross_counts_three(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_counts(attach_labels(spark, data_dir), spec.LABELS)


def cpx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cluster_profile(attach_labels(spark, data_dir), spec.CPX)


def usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cluster_profile(attach_labels(spark, data_dir), spec.USAGE)


def all_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cluster_profile(attach_labels(spark, data_dir), spec.ALL)


def dimension_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three profiles in one long table, from one scan of the labelled rows."""
    return reports.long_profiles(attach_labels(spark, data_dir))


def contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the six contract descriptors by contract segment.

    The contract segment of a subscriber is its recoded lifetime-value band
    (clv_agg after the sentinel recode), the contract class the extract
    carries; rows without a key or a band are left out.
    """
    rows = prep.prepare_kpis(kpis(spark, data_dir))
    banded = rows.where(F.col(spec.KEY).isNotNull()).withColumn(spec.CONTRACT.label, F.col("clv_agg"))
    return reports.cluster_profile(banded, spec.CONTRACT)


# ---------------------------------------------------------------- sinks


def report_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the cpx x usage cross counts as one CSV file with a header, then read it back."""
    folder = folder or result_dir(spark, data_dir, "reports", "cross_counts")
    sinks.write_report(cross_counts(spark, data_dir), folder, "csv")
    return sinks.read_report(spark, folder, "cluster_cpx int, cluster_usage int, count bigint", "csv")


def report_set_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the three profiles, one Parquet folder each, and read them back in long form.

    The rows are labelled and aggregated once for all profiles.
    """
    folder = folder or result_dir(spark, data_dir, "reports", "profiles")
    dims = {d.name: d for d in spec.CLUSTERED_DIMENSIONS}
    per_segment = reports.segment_aggregates(attach_labels(spark, data_dir)).persist()
    try:
        paths = sinks.write_report_set({name: reports.profile_from_segments(per_segment, d) for name, d in dims.items()}, folder)
    finally:
        per_segment.unpersist()
    return reports.profiles_to_long([(dims[name], spark.read.parquet(p)) for name, p in paths.items()])


def result_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the labelled table as Parquet, replacing any earlier one, and read it back."""
    folder = folder or result_dir(spark, data_dir, "labelled")
    sinks.write_table(attach_labels(spark, data_dir), folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- reference SQL

CURRENT_LABELS_CTE = """
current AS (
  SELECT user_id, labelled_at, cluster_cpx, cluster_usage, cluster_All FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY labelled_at DESC,
           cluster_cpx ASC NULLS LAST, cluster_usage ASC NULLS LAST, cluster_All ASC NULLS LAST) AS rn
    FROM segment_labels WHERE user_id IS NOT NULL) WHERE rn = 1
)"""

CURRENT_LABELS_SQL = "WITH" + CURRENT_LABELS_CTE + "\nSELECT * FROM current"

LABELLED_CTE = PREPARED_CTE + "," + CURRENT_LABELS_CTE + f""",
labelled AS (
  SELECT {", ".join("p." + c for c in spec.SELECTED_COLUMNS)}, c.cluster_cpx, c.cluster_usage, c.cluster_All
  FROM prepared p JOIN current c ON p.user_id = c.user_id
)"""

ATTACH_LABELS_SQL = "WITH" + LABELLED_CTE + "\nSELECT * FROM labelled"

CLUSTER_SIZES_SQL = "WITH" + LABELLED_CTE + """
SELECT dimension, cluster, count FROM (
  SELECT 'cpx' AS dimension, cluster_cpx AS cluster, count(*) AS count, 1 AS o FROM labelled GROUP BY 2
  UNION ALL SELECT 'usage', cluster_usage, count(*), 2 FROM labelled GROUP BY 2
  UNION ALL SELECT 'All', cluster_All, count(*), 3 FROM labelled GROUP BY 2)
ORDER BY o, cluster NULLS FIRST
"""

CROSS_COUNTS_SQL = "WITH" + LABELLED_CTE + """
SELECT cluster_cpx, cluster_usage, count(*) AS count FROM labelled GROUP BY 1, 2
"""

CROSS_COUNTS_THREE_SQL = "WITH" + LABELLED_CTE + """
SELECT cluster_cpx, cluster_usage, cluster_All, count(*) AS count FROM labelled GROUP BY 1, 2, 3
"""


def _avg_sql(c: str) -> str:
    return f"avg(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def _profile_sql(dim: spec.Dimension) -> str:
    avgs = ", ".join(f"{_avg_sql(c)} AS avg_{c}" for c in dim.profile)
    return ("WITH" + LABELLED_CTE + f"\nSELECT {dim.label}, {avgs}, count(*) AS count FROM labelled "
            f"WHERE {dim.label} IS NOT NULL GROUP BY 1 ORDER BY 1")


CPX_PROFILE_SQL = _profile_sql(spec.CPX)
USAGE_PROFILE_SQL = _profile_sql(spec.USAGE)
ALL_PROFILE_SQL = _profile_sql(spec.ALL)


def _long_profiles_sql() -> str:
    parts = []
    for d in spec.CLUSTERED_DIMENSIONS:
        for c in d.profile:
            parts.append(f"SELECT '{d.name}' AS dimension, {d.label} AS cluster, '{c}' AS measure, "
                         f"{_avg_sql(c)} AS value, count(*) AS count FROM labelled "
                         f"WHERE {d.label} IS NOT NULL GROUP BY 2")
    return "WITH" + LABELLED_CTE + "\n" + "\nUNION ALL\n".join(parts)


DIMENSION_PROFILES_SQL = _long_profiles_sql()
REPORT_ROUNDTRIP_SQL = CROSS_COUNTS_SQL
REPORT_SET_ROUNDTRIP_SQL = DIMENSION_PROFILES_SQL
RESULT_ROUNDTRIP_SQL = ATTACH_LABELS_SQL

CONTRACT_PROFILE_SQL = "WITH" + PREPARED_CTE + "\nSELECT clv_agg AS cluster_contract, " + ", ".join(
    f"{_avg_sql(c)} AS avg_{c}" for c in spec.DESCRIPTORS) + (
    ", count(*) AS count FROM prepared WHERE user_id IS NOT NULL AND clv_agg IS NOT NULL GROUP BY 1 ORDER BY 1")

