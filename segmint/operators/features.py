"""Feature vectors: assembly, standardisation, per-dimension views, one-hot encoding.

Inside jobs the features stay plain double columns, which keeps scaling and the
distance arithmetic of k-means in generated code; arrays and ML vectors are
built only at the edges (outputs and MLlib estimators).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions.columns import zero_if_missing


def filled_features(logged: DataFrame, features: Sequence[str] = spec.ALL_FEATURES,
                    key: str = spec.KEY) -> DataFrame:
    """Key plus the features as doubles, NULL and NaN replaced by 0.0."""
    return logged.select(key, *[zero_if_missing(c).alias(c) for c in features])


def assemble(df: DataFrame, features: Sequence[str], out: str = "features",
             key: str = spec.KEY) -> DataFrame:
    """Key plus one array<double> column packing the features in order."""
    return df.select(key, F.array(*[F.col(c) for c in features]).alias(out))


def to_ml_vector(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Append an ML vector of the (already filled) feature columns, for MLlib estimators."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


# -------------------------------------------------------------- scaling


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and sample standard deviation (NULL for fewer than two rows)."""

    features: tuple[str, ...]
    means: Mapping[str, float]
    stddevs: Mapping[str, float | None]

    def subset(self, features: Sequence[str]) -> "Scaler":
        return Scaler(tuple(features), {f: self.means[f] for f in features},
                      {f: self.stddevs[f] for f in features})


def scaler_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: mean_<f> and sd_<f> for each feature (one partial + final aggregate)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_samp(f).alias(f"sd_{f}")]
    return df.agg(*aggs)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit means and sample deviations of every feature in one pass.

    z-scores are per column, so one fit over the union of all dimensions serves
    every dimension (use `Scaler.subset`).
    """
    row = scaler_moments(df, features).first()
    if row is None or row[f"mean_{features[0]}"] is None:
        raise ValueError("cannot standardise an empty input")
    return Scaler(tuple(features), {f: float(row[f"mean_{f}"]) for f in features},
                  {f: (None if row[f"sd_{f}"] is None else float(row[f"sd_{f}"])) for f in features})


def standardize_columns(df: DataFrame, scaler: Scaler, suffix: str = "") -> DataFrame:
    """(x - mean) / sd per feature; a constant feature or a single row gives 0.0."""
    cols = {}
    for f in scaler.features:
        sd = scaler.stddevs[f]
        if sd is None or sd == 0.0:
            cols[f + suffix] = F.lit(0.0)
        else:
            cols[f + suffix] = (F.col(f) - F.lit(scaler.means[f])) / F.lit(sd)
    return df.withColumns(cols)


def scaler_table(filled: DataFrame, dimensions: Sequence[spec.Dimension] = spec.CLUSTERED_DIMENSIONS,
                 not_logged: Sequence[str] = spec.NOT_LOGGED) -> DataFrame:
    """The scaler of a new model as a table: (dimension, position, feature, logged, mean, stddev).

    One aggregate over the rows, then the per-dimension layout is generated with
    `inline`, so the statistics never leave the cluster.
    """
    features = list(dict.fromkeys(f for d in dimensions for f in d.features))
    moments = scaler_moments(filled, features)
    rows = []
    for d in dimensions:
        for pos, f in enumerate(d.features):
            rows.append(F.struct(F.lit(d.name).alias("dimension"), F.lit(pos).alias("position"),
                                 F.lit(f).alias("feature"), F.lit(f not in not_logged).alias("logged"),
                                 F.col(f"mean_{f}").alias("mean"), F.col(f"sd_{f}").alias("stddev")))
    return moments.select(F.inline(F.array(*rows)))


# -------------------------------------------------------------- one-hot


def one_hot(df: DataFrame, column: str) -> DataFrame:
    """One-hot encode a category index; the vector replaces the column and moves last.

    The last category is dropped (all zeros). Negative, fractional and NULL
    indices are rejected by the encoder.
    """
    scratch = f"__{column}_one_hot"
    while scratch in df.columns:
        scratch = "_" + scratch
    model = OneHotEncoder(inputCols=[column], outputCols=[scratch], dropLast=True).fit(df)
    encoded = model.transform(df)
    return (encoded.drop(column)
            .withColumn(column, vector_to_array(F.col(scratch)))
            .drop(scratch))
