"""Pearson correlation of every pair of columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark import StorageLevel
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.features import to_ml_vector


def correlations(filled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_a, column_b, correlation) for every two of the columns, in their order; NULL where one is constant.

    Values must be neither NULL nor NaN. Only a matrix of columns by columns reaches the driver.
    """
    rows = filled.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        varied = rows.agg(*[(F.min(c) < F.max(c)).alias(c) for c in columns]).first()
        used = [c for c in columns if varied[c]]
        matrix = Correlation.corr(to_ml_vector(rows, used), "features").first()[0].toArray() if used else None
    finally:
        rows.unpersist()
    place = {c: i for i, c in enumerate(used)}
    found = [(a, b, min(1.0, max(-1.0, float(matrix[place[a], place[b]]))) if a in place and b in place else None) for a, b in combinations(columns, 2)]
    return filled.sparkSession.createDataFrame(found, "column_a string, column_b string, correlation double")
