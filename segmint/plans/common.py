"""Building blocks shared by the jobs: the prepared, selected, logged and standardised rows.

Everything here is lazy except the two small fits (imputation means, scaler
moments), whose results are model-sized and enter later plans as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators import features as feat
from segmint.operators import prepare as prep
from segmint.sources.tables import read_kpis, table_path


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 required columns of the extract."""
    return read_kpis(spark, table_path(data_dir, "subscriber_kpis"))


def prepared(kpi_rows: DataFrame, state: prep.ImputationMeans | None = None) -> DataFrame:
    return prep.prepare_kpis(kpi_rows, state)


def selected(kpi_rows: DataFrame, state: prep.ImputationMeans | None = None) -> DataFrame:
    return prep.select_features(prep.prepare_kpis(kpi_rows, state))


@dataclass
class StandardFeatures:
    """Key plus the standardised All features as double columns, and the scaler used."""

    rows: DataFrame
    scaler: feat.Scaler


def filled_logged_features(selected_rows: DataFrame, key: str = spec.KEY) -> DataFrame:
    """Rows with a key: the 12 features after ln(x + 1), NULL and NaN as 0.0."""
    logged = prep.log_transform(selected_rows.where(F.col(key).isNotNull()).select(key, *spec.ALL_FEATURES))
    return feat.filled_features(logged, spec.ALL_FEATURES, key)


def standard_features(selected_rows: DataFrame, key: str = spec.KEY) -> StandardFeatures:
    """Standardise the filled, logged features with their own means and deviations.

    z-scores are per column, so one fit over the 12 features of All serves the
    cpx and usage dimensions too.
    """
    filled = filled_logged_features(selected_rows, key)
    scaler = feat.fit_scaler(filled, spec.ALL_FEATURES)
    return StandardFeatures(feat.standardize_columns(filled, scaler), scaler)


def dimension_arrays(rows: DataFrame, key: str = spec.KEY) -> DataFrame:
    """Key plus features_cpx, features_usage and features_All as arrays."""
    return rows.select(key, *[F.array(*[F.col(c) for c in d.features]).alias(f"features_{d.name}")
                              for d in spec.CLUSTERED_DIMENSIONS])
