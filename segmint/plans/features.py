"""Jobs of the feature stage: assembled, standardised and per-dimension vectors, one-hot, PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators import features as feat
from segmint.operators import pca as pca_ops
from segmint.operators import prepare as prep
from segmint.plans.common import (dimension_arrays, filled_logged_features, kpis, selected,
                                  standard_features)
from segmint.plans.preparation import PREPARED_CTE

PCA_COMPONENTS = 3


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 logged features per keyed row, as one array, missing as 0.0."""
    filled = filled_logged_features(selected(kpis(spark, data_dir)))
    return feat.assemble(filled, spec.ALL_FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled vectors as z-scores per element."""
    std = standard_features(selected(kpis(spark, data_dir)))
    return feat.assemble(std.rows, spec.ALL_FEATURES)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of every logged feature, laid out per dimension."""
    return feat.scaler_table(filled_logged_features(selected(kpis(spark, data_dir))))


def dimension_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """features_cpx, features_usage and features_All per keyed row."""
    return dimension_arrays(standard_features(selected(kpis(spark, data_dir))).rows)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recoded lifetime-value band, one-hot encoded in place (last band dropped)."""
    bands = prep.recode_sentinel(kpis(spark, data_dir)).select(spec.KEY, "clv_agg")
    return feat.one_hot(bands.where(F.col("clv_agg").isNotNull()), "clv_agg")


def _components(spark: SparkSession, data_dir: str, k: int):
    rows = standard_features(selected(kpis(spark, data_dir))).rows
    return rows, pca_ops.fit_pca(rows, spec.ALL_FEATURES, k)


def pca_project(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Every keyed row's standardised All features projected on the first k components."""
    rows, comps = _components(spark, data_dir, k)
    return rows.select(spec.KEY, F.array(*pca_ops.projection(comps)).alias("components"))


def pca_variance(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    rows, comps = _components(spark, data_dir, k)
    return pca_ops.variance_table(rows, comps)


def pca_loadings(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS) -> DataFrame:
    rows, comps = _components(spark, data_dir, k)
    return pca_ops.loadings_table(rows, comps)


# ---------------------------------------------------------------- reference SQL


def _logged_filled(c: str) -> str:
    v = c if c in spec.NOT_LOGGED else f"ln(CAST({c} AS DOUBLE) + 1)"
    guard = f"{c} IS NULL OR isnan(CAST({c} AS DOUBLE))" + ("" if c in spec.NOT_LOGGED else f" OR {c} <= -1")
    return f"CASE WHEN {guard} THEN 0.0 ELSE {v} END"


# Keyed rows with the 12 filled, logged features, as a CTE named `filled`.
FILLED_CTE = PREPARED_CTE + ",\nfilled AS (SELECT user_id, " + ", ".join(
    f"{_logged_filled(c)} AS {c}" for c in spec.ALL_FEATURES) + " FROM prepared WHERE user_id IS NOT NULL)"

# Standardised features as a CTE named `z`.
Z_CTE = FILLED_CTE + ",\nz AS (SELECT user_id, " + ", ".join(
    f"CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS {c}" for c in spec.ALL_FEATURES) + " FROM filled)"

ASSEMBLE_FEATURES_SQL = "WITH" + FILLED_CTE + "\nSELECT user_id, [" + ", ".join(spec.ALL_FEATURES) + "] AS features FROM filled"

STANDARDIZE_SQL = "WITH" + Z_CTE + "\nSELECT user_id, [" + ", ".join(spec.ALL_FEATURES) + "] AS features FROM z"

DIMENSION_FEATURES_SQL = "WITH" + Z_CTE + "\nSELECT user_id, " + ", ".join(
    "[" + ", ".join(d.features) + f"] AS features_{d.name}" for d in spec.CLUSTERED_DIMENSIONS) + " FROM z"

SCALER_FIT_SQL = "WITH" + FILLED_CTE + ",\nlayout AS (" + " UNION ALL ".join(
    f"SELECT '{d.name}' AS dimension, {i} AS position, '{f}' AS feature, {str(f not in spec.NOT_LOGGED).upper()} AS logged"
    for d in spec.CLUSTERED_DIMENSIONS for i, f in enumerate(d.features)) + "),\nstats AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_samp({f}) AS stddev FROM filled" for f in spec.ALL_FEATURES) + """)
SELECT l.dimension, CAST(l.position AS INTEGER) AS position, l.feature, l.logged, s.mean, s.stddev
FROM layout l JOIN stats s USING (feature)
"""

ONE_HOT_SQL = """
WITH b AS (SELECT user_id, CASE WHEN clv_agg = -1 THEN 1 ELSE clv_agg END AS clv_agg FROM subscriber_kpis),
     m AS (SELECT max(clv_agg) AS m FROM b)
SELECT user_id, list_transform(range(m.m), lambda i: CASE WHEN i = b.clv_agg THEN 1.0 ELSE 0.0 END) AS clv_agg
FROM b CROSS JOIN m WHERE b.clv_agg IS NOT NULL
"""
