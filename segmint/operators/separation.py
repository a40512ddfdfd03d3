"""Quality of a clustering: size, cost and silhouette of every cluster, without comparing rows in pairs.

The mean squared distance from a row to all rows of a cluster is its squared distance to the cluster's mean
plus the cluster's own mean squared distance to that mean. So a cluster's size, sum and cost
are all that a silhouette needs of it: one pass collects them, a second one averages the silhouettes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.functions.vectors import squared_distances
from segmint.operators.kmeans import Model, cluster_stats


def silhouettes(x: np.ndarray, centres: np.ndarray, counts: np.ndarray, means: np.ndarray, spreads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's label, the nearest centre, and its silhouette; the other arrays have an entry for each centre."""
    labels = squared_distances(x, centres).argmin(axis=1)
    rows = np.arange(len(x))
    apart = squared_distances(x, means) + spreads
    own = apart[rows, labels] * counts[labels] / np.maximum(counts[labels] - 1, 1)  # the row itself does not count
    apart[:, counts == 0] = np.inf
    apart[rows, labels] = np.inf
    other = apart.min(axis=1)
    larger = np.maximum(own, other)
    return labels, np.where((counts[labels] > 1) & (larger > 0), (other - own) / np.where(larger > 0, larger, 1), 0.0)


def cluster_quality(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """(dimension, cluster, count, cost, silhouette) for each model and cluster that has rows.

    cost is the sum of squared distances to the centre, silhouette the mean over the cluster's rows of
    (b - a) / max(a, b): a is the mean squared distance to the cluster's other rows, b the smallest one to all rows of
    another cluster. A row alone in its cluster counts 0; a model with only one cluster has NULL.
    `rows` is read twice and should be persisted.
    """
    found = {(r["m"], r["c"]): r for r in cluster_stats(rows, models)}
    plans = []
    for i, m in enumerate(models):
        centres = np.asarray(m.centres, dtype=float)
        counts, means, spreads = np.zeros(m.k), centres.copy(), np.zeros(m.k)
        for c in range(m.k):
            if r := found.get((i, c)):
                counts[c] = r["n"]
                means[c] = [r[f"s{j}"] / r["n"] for j in range(len(m.features))]
                spreads[c] = max(0.0, r["cost"] / r["n"] - ((means[c] - centres[c]) ** 2).sum())
        plans.append((list(m.features), centres, counts, means, spreads))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros(len(p[1])) for p in plans]
        for batch in batches:
            for total, (features, *state) in zip(totals, plans, strict=True):
                if (state[1] > 0).sum() > 1:
                    labels, values = silhouettes(batch[features].to_numpy(dtype=float), *state)
                    total += np.bincount(labels, weights=values, minlength=len(total))
        yield pd.DataFrame([(i, c, v) for i, total in enumerate(totals) for c, v in enumerate(total)], columns=["m", "c", "total"])

    columns = list(dict.fromkeys(f for m in models for f in m.features))
    totals = {(r["m"], r["c"]): r["total"] for r in
              rows.select(*columns).mapInPandas(add_up, "m int, c int, total double").groupBy("m", "c").agg(F.sum("total").alias("total")).collect()}
    alone = {i for i, p in enumerate(plans) if (p[2] > 0).sum() < 2}
    result = [(models[i].name, c, r["n"], r["cost"], None if i in alone else totals[i, c] / r["n"]) for (i, c), r in sorted(found.items())]
    return rows.sparkSession.createDataFrame(result, "dimension string, cluster int, count long, cost double, silhouette double")
