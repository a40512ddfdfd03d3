"""Nearest centres found with a matrix product are those of the exact distances."""

from __future__ import annotations

import numpy as np

from segmint.functions import vectors


def test_labels_are_those_of_exact_distances(monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 12))
    centres[7] = centres[3]  # a tie for every row near it
    centres[9] = np.nextafter(centres[4], 9)
    x = np.concatenate([rng.normal(size=(9000, 12)), centres, (centres[:10] + centres[10:]) / 2, rng.normal(size=(50, 12)) * 1e9])
    x[5, 2], x[6, 0] = np.nan, np.inf
    exact = vectors.squared_distances(x, centres)
    measured = []
    monkeypatch.setattr(vectors, "squared_distances", lambda rows, c, f=vectors.squared_distances: measured.append(len(rows)) or f(rows, c))
    labels = vectors.nearest(x, centres)
    assert (labels == exact.argmin(axis=1)).all()
    assert sum(measured) < len(x) / 4  # the others needed no exact distances to all centres
    assert np.array_equal(vectors.distances_to(x, centres[labels]), exact[np.arange(len(x)), labels], equal_nan=True)
