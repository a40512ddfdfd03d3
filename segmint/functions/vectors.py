"""Nearest centres of feature vectors, computed with NumPy on Arrow batches.

Feature vectors travel as plain double columns. A model's centres are k x d numbers
that every task holds, so labelling needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructType

# Rows whose distances are estimated at once, which bounds the memory for the estimates.
BLOCK_ROWS = 16384


@dataclass(frozen=True)
class Labeller:
    """Labels the vectors held in `features`; cluster `ids` count from 0 unless given."""

    features: Sequence[str]
    centres: Sequence[Sequence[float]]
    ids: Sequence[int] | None = None


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every centre, added feature by feature from left to right."""
    d = np.zeros((len(x), len(centres)))
    for j in range(centres.shape[1]):
        diff = x[:, j:j + 1] - centres[None, :, j]
        d += diff * diff
    return d


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of every row's nearest centre by `squared_distances`, ties to the lowest.

    A matrix product estimates the distances. Rows where another centre is as near within the
    estimate's rounding error are measured exactly, so the labels are those of the exact distances.
    """
    labels = np.empty(len(x), np.intp)
    half = (centres * centres).sum(axis=1)[:, None] / 2
    held = np.empty(len(centres) * BLOCK_ROWS)
    for at in range(0, len(x), BLOCK_ROWS):
        rows = x[at:at + BLOCK_ROWS]
        estimate = np.matmul(centres, rows.T, out=held[:len(centres) * len(rows)].reshape(len(centres), len(rows)))
        np.subtract(half, estimate, out=estimate)
        error = 1e-14 * (centres.shape[1] + 4) * (distances_to(rows, np.zeros((1, centres.shape[1]))) + 2 * half.max())
        found = estimate.argmin(axis=0)
        each = np.arange(len(rows))
        with np.errstate(invalid="ignore"):
            least = estimate[found, each] + error
        estimate[found, each] = np.inf
        unsure = np.flatnonzero(~(estimate.min(axis=0) > least))  # also rows with values that are not finite
        found[unsure] = squared_distances(rows[unsure], centres).argmin(axis=1)
        labels[at:at + BLOCK_ROWS] = found
    return labels


def distances_to(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every row to the centre in the same row (or the only one), added as in `squared_distances`."""
    d = np.zeros(len(x))
    for j in range(x.shape[1]):
        diff = x[:, j] - centres[:, j]
        d += diff * diff
    return d


def add_labels(df: DataFrame, labellers: Mapping[str, Labeller], drop: Sequence[str] = ()) -> DataFrame:
    """Append one int column per labeller with the nearest centre's id, ties to the lowest; leave out `drop`."""
    plans = []
    for labeller in labellers.values():
        centres = np.asarray(labeller.centres, dtype=float)
        if not len(centres):
            raise ValueError("no centres")
        if centres.shape[1] != len(labeller.features):
            raise ValueError(f"centre has {centres.shape[1]} values, vector has {len(labeller.features)}")
        ids = np.arange(len(centres)) if labeller.ids is None else np.asarray(labeller.ids)
        order = np.argsort(ids, kind="stable")
        plans.append((list(labeller.features), centres[order], ids[order].astype(np.int32)))
    left_out = {*drop, *labellers}
    kept = [f for f in df.schema.fields if f.name not in left_out]
    schema = StructType(kept)
    for name in labellers:
        schema = schema.add(name, IntegerType())
    names = schema.names

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[n] for n in names[:len(names) - len(plans)]]
            for features, centres, ids in plans:
                x = np.column_stack([batch[f].to_numpy(zero_copy_only=False).astype(float) for f in features])
                columns.append(pa.array(ids[nearest(x, centres)]))
            yield pa.RecordBatch.from_arrays(columns, names)

    return df.mapInArrow(label, schema)
