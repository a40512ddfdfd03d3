"""Jobs of the preparation stage, one per step, each reading the extract from a data folder.

Every job takes (spark, data_dir) and returns a lazy DataFrame. The SQL texts
state the same results for DuckDB over tables registered under their names;
tests compare the two.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from segmint import spec
from segmint.operators import prepare as prep
from segmint.operators import reports
from segmint.plans.common import kpis, selected


def kpi_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 required columns of the extract, values unchanged."""
    return kpis(spark, data_dir)


def recode_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.recode_sentinel(kpis(spark, data_dir)).select(spec.KEY, "clv_agg")


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.fill_constant(kpis(spark, data_dir)).select(spec.KEY, *spec.CEX_RATES)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.column_means(kpis(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = kpis(spark, data_dir)
    return prep.impute(rows, prep.fit_imputer(rows)).select(
        spec.KEY, spec.THROUGHPUT, "calls_sum", "data_records_sum", "LTE_data_records_sum", "data_volume_sum")


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = kpis(spark, data_dir)
    return prep.impute(rows, prep.fit_imputer(rows))


def ratio_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.ratio_share(_imputed(spark, data_dir)).select(spec.KEY, spec.CALLS_DATA_RATIO)


def ratio_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.ratio_per_record(_imputed(spark, data_dir)).select(spec.KEY, spec.DATA_SESSIONS)


def ratio_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.ratio_part(_imputed(spark, data_dir)).select(spec.KEY, spec.LTE_RATIO)


def rescale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.rescale(prep.fill_constant(kpis(spark, data_dir))).select(spec.KEY, *spec.CEX_RATES)


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prep.ratio_per_record(_imputed(spark, data_dir))
    return prep.convert_units(rows).select(spec.KEY, "data_volume_sum", spec.DATA_SESSIONS)


def indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.indicator_flags(kpis(spark, data_dir)).select(spec.KEY, *spec.CANCELLATION_FLAGS)


def prepare_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.prepare_kpis(kpis(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return selected(kpis(spark, data_dir))


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.log_transform(selected(kpis(spark, data_dir)))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary report of the selected columns before the log, approximate quartiles."""
    return reports.summary_stats(selected(kpis(spark, data_dir)))


def summary_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary report of the selected columns before the log, exact quartiles.

    The extract is read once: the means that fill gaps and all passes of the report use the same stored rows.
    """
    rows = kpis(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return reports.summary_stats_exact(selected(rows))
    finally:
        rows.unpersist()


# ---------------------------------------------------------------- reference SQL

_CEX = ", ".join(spec.CEX_RATES)

KPI_SCAN_SQL = f"""
SELECT user_id, {_CEX}, avg_thp_dl_mbps, calls_sum, data_records_sum, LTE_data_records_sum,
       data_volume_sum, clv_agg, magenta1, streaming_streamon, kuendigung3_12, morpu_avg, clv123
FROM subscriber_kpis
"""

RECODE_SENTINEL_SQL = """
SELECT user_id, CASE WHEN clv_agg = -1 THEN 1 ELSE clv_agg END AS clv_agg FROM subscriber_kpis
"""

FILL_CONSTANT_SQL = "SELECT user_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" for c in spec.CEX_RATES
) + " FROM subscriber_kpis"

# Means over present values; integer totals are summed exactly.
def means_cte(source: str = "subscriber_kpis") -> str:
    return f"""
means AS (
  SELECT avg(CASE WHEN isnan(avg_thp_dl_mbps) THEN NULL ELSE avg_thp_dl_mbps END) AS m_thp,
         CAST(sum(data_volume_sum) AS DOUBLE) / count(data_volume_sum) AS m_vol,
         CAST(sum(calls_sum) AS DOUBLE) / count(calls_sum) AS m_calls,
         CAST(sum(data_records_sum) AS DOUBLE) / count(data_records_sum) AS m_rec,
         CAST(sum(LTE_data_records_sum) AS DOUBLE) / count(LTE_data_records_sum) AS m_lte,
         CAST(trunc(CAST(sum(data_volume_sum) AS HUGEINT) / count(data_volume_sum)) AS BIGINT) AS f_vol,
         CAST(trunc(CAST(sum(calls_sum) AS HUGEINT) / count(calls_sum)) AS BIGINT) AS f_calls,
         CAST(trunc(CAST(sum(data_records_sum) AS HUGEINT) / count(data_records_sum)) AS BIGINT) AS f_rec,
         CAST(trunc(CAST(sum(LTE_data_records_sum) AS HUGEINT) / count(LTE_data_records_sum)) AS BIGINT) AS f_lte
  FROM {source}
)"""


_MEANS_CTE = means_cte()


def imputed_cte(source: str = "subscriber_kpis", means_source: str = "subscriber_kpis") -> str:
    """Means over `means_source`, applied to the rows of `source`, as CTEs `means` and `imputed`."""
    return means_cte(means_source) + f""",
imputed AS (
  SELECT k.*,
         CASE WHEN k.avg_thp_dl_mbps IS NULL OR isnan(k.avg_thp_dl_mbps) THEN m.m_thp ELSE k.avg_thp_dl_mbps END AS i_thp,
         coalesce(k.calls_sum, m.f_calls) AS i_calls,
         coalesce(k.data_records_sum, m.f_rec) AS i_rec,
         coalesce(k.LTE_data_records_sum, m.f_lte) AS i_lte,
         coalesce(k.data_volume_sum, m.f_vol) AS i_vol
  FROM {source} k CROSS JOIN means m
)"""


_IMPUTED_CTE = imputed_cte()

COLUMN_MEANS_SQL = "WITH" + _MEANS_CTE + """
SELECT m_thp AS mean_avg_thp_dl_mbps, m_vol AS mean_data_volume_sum, m_calls AS mean_calls_sum,
       m_rec AS mean_data_records_sum, m_lte AS mean_LTE_data_records_sum FROM means
"""

IMPUTE_MEAN_SQL = "WITH" + _IMPUTED_CTE + """
SELECT user_id, i_thp AS avg_thp_dl_mbps, i_calls AS calls_sum, i_rec AS data_records_sum,
       i_lte AS LTE_data_records_sum, i_vol AS data_volume_sum FROM imputed
"""

RATIO_SHARE_SQL = "WITH" + _IMPUTED_CTE + """
SELECT user_id, coalesce(CAST(i_calls AS DOUBLE) / NULLIF(i_rec + i_calls, 0), 0.0) AS calls_data_ratio FROM imputed
"""

RATIO_PER_RECORD_SQL = "WITH" + _IMPUTED_CTE + """
SELECT user_id, coalesce(CAST(i_vol AS DOUBLE) / NULLIF(i_rec, 0), 0.0) AS data_sessions FROM imputed
"""

RATIO_PART_SQL = "WITH" + _IMPUTED_CTE + """
SELECT user_id, coalesce(CAST(i_lte AS DOUBLE) / NULLIF(i_rec, 0), 0.0) AS lte_ratio FROM imputed
"""


def _filled_rate(c: str) -> str:
    factor = spec.RATE_FACTORS.get(c)
    filled = f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"
    return f"({filled}) * {factor}" if factor else filled


RESCALE_RATES_SQL = "SELECT user_id, " + ", ".join(
    f"{_filled_rate(c)} AS {c}" for c in spec.CEX_RATES) + " FROM subscriber_kpis"

CONVERT_UNITS_SQL = "WITH" + _IMPUTED_CTE + """
SELECT user_id, CAST(i_vol AS DOUBLE) / 1073741824.0 AS data_volume_sum,
       coalesce(CAST(i_vol AS DOUBLE) / NULLIF(i_rec, 0), 0.0) / 1048576.0 AS data_sessions FROM imputed
"""

INDICATOR_FLAGS_SQL = """
SELECT user_id, CASE WHEN kuendigung3_12 = 3 THEN 1 ELSE 0 END AS kuendigung3_12_3,
       CASE WHEN kuendigung3_12 = 13 THEN 1 ELSE 0 END AS kuendigung3_12_13 FROM subscriber_kpis
"""

def prepared_cte(source: str = "subscriber_kpis", extra: tuple[str, ...] = (),
                 means_source: str = "subscriber_kpis") -> str:
    """The prepared rows of `source` (26 columns, then `extra`), as a CTE named `prepared`."""
    carried = "".join(f", {c}" for c in extra)
    return imputed_cte(source, means_source) + ",\nprepared AS (\n  SELECT user_id, " + ", ".join(
        f"{_filled_rate(c)} AS {c}" for c in spec.CEX_RATES) + """,
         i_thp AS avg_thp_dl_mbps, i_calls AS calls_sum, i_rec AS data_records_sum,
         i_lte AS LTE_data_records_sum, CAST(i_vol AS DOUBLE) / 1073741824.0 AS data_volume_sum,
         CASE WHEN clv_agg = -1 THEN 1 ELSE clv_agg END AS clv_agg, magenta1, streaming_streamon,
         kuendigung3_12, morpu_avg, clv123,
         coalesce(CAST(i_calls AS DOUBLE) / NULLIF(i_rec + i_calls, 0), 0.0) AS calls_data_ratio,
         coalesce(CAST(i_vol AS DOUBLE) / NULLIF(i_rec, 0), 0.0) / 1048576.0 AS data_sessions,
         coalesce(CAST(i_lte AS DOUBLE) / NULLIF(i_rec, 0), 0.0) AS lte_ratio,
         CASE WHEN kuendigung3_12 = 3 THEN 1 ELSE 0 END AS kuendigung3_12_3,
         CASE WHEN kuendigung3_12 = 13 THEN 1 ELSE 0 END AS kuendigung3_12_13""" + carried + """
  FROM imputed
)"""


PREPARED_CTE = prepared_cte()

PREPARE_KPIS_SQL = "WITH" + PREPARED_CTE + "\nSELECT * FROM prepared"

SELECTED_LIST = ", ".join(spec.SELECTED_COLUMNS)
SELECT_FEATURES_SQL = "WITH" + PREPARED_CTE + f"\nSELECT {SELECTED_LIST} FROM prepared"


def _ln1p_sql(c: str) -> str:
    return f"CASE WHEN {c} > -1 THEN ln(CAST({c} AS DOUBLE) + 1) WHEN isnan(CAST({c} AS DOUBLE)) THEN CAST('NaN' AS DOUBLE) END"


LOG_TRANSFORM_SQL = "WITH" + PREPARED_CTE + "\nSELECT " + ", ".join(
    c if c == spec.KEY or c in spec.NOT_LOGGED else f"{_ln1p_sql(c)} AS {c}"
    for c in spec.SELECTED_COLUMNS) + " FROM prepared"


def _exact_summary_sql() -> str:
    cols = spec.SELECTED_COLUMNS
    vals = ", ".join(f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"
                     for c in cols)
    parts = []
    for stat, fn in (("count", "CAST(count({c}) AS DOUBLE)"), ("mean", "avg({c})"), ("stddev", "stddev_samp({c})"),
                     ("min", "min({c})")):
        parts.append(f"SELECT '{stat}' AS summary, " + ", ".join(f"{fn.format(c=c)} AS {c}" for c in cols) + " FROM v")
    for name, num, den in (("25%", 1, 4), ("50%", 1, 2), ("75%", 3, 4)):
        sel = ", ".join(
            f"(SELECT {c} FROM (SELECT {c}, row_number() OVER (ORDER BY {c}) AS r FROM v WHERE {c} IS NOT NULL) "
            f"WHERE r = (SELECT CAST(ceil(count({c}) * {num} / {den}.0) AS BIGINT) FROM v)) AS {c}" for c in cols)
        parts.append(f"SELECT '{name}' AS summary, {sel}")
    parts.append("SELECT 'max' AS summary, " + ", ".join(f"max({c}) AS {c}" for c in cols) + " FROM v")
    return "WITH" + PREPARED_CTE + f",\nv AS (SELECT {vals} FROM prepared)\n" + "\nUNION ALL\n".join(parts)


SUMMARY_STATS_EXACT_SQL = _exact_summary_sql()
