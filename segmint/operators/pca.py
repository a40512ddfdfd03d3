"""Principal components of feature columns.

MLlib's `PCA` fits the components from the sample covariance matrix (a d x d
aggregate, model-sized). Component signs are arbitrary, so each component is
flipped to make its element of largest absolute value positive. Projections are
plain dot products with the loadings inlined, and rows are not centred first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.operators.features import to_ml_vector


@dataclass(frozen=True)
class Components:
    features: tuple[str, ...]
    loadings: np.ndarray          # d x k, column j is component j + 1
    explained: tuple[float, ...]  # share of the total variance per component


def fit_pca(df: DataFrame, features: Sequence[str], k: int) -> Components:
    """Fit k principal components of the given (filled) columns."""
    if not 1 <= k <= len(features):
        raise ValueError(f"k must lie in [1, {len(features)}], got {k}")
    vec = "__pca_features"
    model = PCA(k=k, inputCol=vec).fit(to_ml_vector(df.select(*features), features, vec))
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    return Components(tuple(features), pc, tuple(float(v) for v in model.explainedVariance.toArray()))


def projection(components: Components) -> list[Column]:
    """One dot-product expression per component."""
    out = []
    for j in range(components.loadings.shape[1]):
        terms = [F.col(f) * F.lit(float(components.loadings[i, j])) for i, f in enumerate(components.features)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out


def variance_table(df: DataFrame, components: Components) -> DataFrame:
    """(component, explained) rows, derived through `df`'s session."""
    rows = [(j + 1, v) for j, v in enumerate(components.explained)]
    return df.sparkSession.createDataFrame(rows, "component int, explained double")


def loadings_table(df: DataFrame, components: Components) -> DataFrame:
    """(component, feature, loading) rows."""
    rows = [(j + 1, f, float(components.loadings[i, j]))
            for j in range(components.loadings.shape[1]) for i, f in enumerate(components.features)]
    return df.sparkSession.createDataFrame(rows, "component int, feature string, loading double")
