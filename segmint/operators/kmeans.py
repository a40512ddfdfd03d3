"""K-means: MLlib fits, reproducible Lloyd iterations, nearest-centre labels and costs.

Two ways to fit:

* `fit_mllib` starts from the centres that `pyspark.ml.clustering.KMeans` chooses with
  a seed, and otherwise keeps to its default settings (k-means|| start, 20 iterations,
  tolerance 1e-4). Its result depends on the random start and on the data layout.
* `lloyd` runs plain Lloyd steps from given starting centres, for a fixed number
  of steps. It fits several models at once (one per dimension, or one per k of a
  sweep) in a single scan per step: each task assigns its rows to the nearest
  centre of every model with NumPy and emits k x d partial sums per model; one
  grouped sum per (model, cluster) brings the new centres back. The result is
  fixed by the input.

Every task labels its rows against the same few centres with NumPy, so labelling
needs no join and no shuffle of the rows. Steps and labels share one distance function.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions.vectors import Labeller, add_labels, distances_to, nearest
from segmint.operators.features import to_ml_vector

Centres = list[list[float]]

# Independent MLlib fits run side by side from this many driver threads.
FIT_CONCURRENCY = 4


@dataclass
class Model:
    """One k-means model: its name, feature columns, current centres and, once known, its cost."""

    name: str
    features: tuple[str, ...]
    centres: Centres
    cost: float | None = None

    @property
    def k(self) -> int:
        return len(self.centres)


# ---------------------------------------------------------------- labels, cost


def assign(df: DataFrame, features: Sequence[str], centres: Centres, out: str = "prediction") -> DataFrame:
    """Append the index of the nearest centre (ties to the lowest index), as int."""
    return add_labels(df, {out: Labeller(features, centres)})


def sizes(df: DataFrame, model: Model) -> dict[int, int]:
    """Rows per nearest centre."""
    rows = assign(df.select(*model.features), model.features, model.centres, "c").groupBy("c").count().collect()
    return {r["c"]: r["count"] for r in rows}


# ---------------------------------------------------------------- MLlib fit


def fit_mllib(df: DataFrame, features: Sequence[str], k: int, seed: int = 1) -> Centres:
    """Fit MLlib k-means on the given (filled) columns; return the centres.

    With fewer distinct points than k, MLlib returns fewer centres.
    """
    (model,) = fit_mllib_many(df, [("", features, k)], seed)
    return model.centres


# ---------------------------------------------------------------- given starts


def first_distinct_vectors(df: DataFrame, features: Sequence[str], k: int,
                           key: str = spec.KEY) -> Centres:
    """The first k distinct vectors when rows are ordered by key, then by the elements."""
    (found,) = first_distinct_of_each(df, [(features, k)], key)
    return found


def first_distinct_of_each(df: DataFrame, wanted: Sequence[tuple[Sequence[str], int]],
                           key: str = spec.KEY) -> list[Centres]:
    """The `first_distinct_vectors` of each (features, k).

    One pass serves all of them. Each task passes on the first k distinct vectors of its rows; those of all tasks
    are then merged.
    """
    def firsts(batches):
        held = [None] * len(wanted)
        for pdf in batches:
            for i, (features, k) in enumerate(wanted):
                rows = pdf
                if held[i] is not None and len(held[i]) == k:  # a later key has no place among the first k
                    rows = pdf[~(pdf[key] > held[i][key].iloc[-1])]
                if len(rows):
                    names = [key, *features]
                    rows = rows[names] if held[i] is None else pd.concat([held[i], rows[names]], ignore_index=True)
                    held[i] = rows.sort_values(names, na_position="last").drop_duplicates(list(features)).head(k)
        for i, (features, _) in enumerate(wanted):
            if held[i] is not None:
                yield pd.DataFrame({"i": i, "first": held[i][key], "vector": list(held[i][list(features)].to_numpy(dtype=float))})

    rows = df.select(key, *dict.fromkeys(f for features, _ in wanted for f in features))
    merged = (rows.mapInPandas(firsts, f"i int, first {rows.schema[key].dataType.simpleString()}, vector array<double>")
              .groupBy("i", "vector").agg(F.min("first").alias("first"))
              .orderBy("i", F.col("first").asc_nulls_last(), "vector").collect())
    return [[list(r["vector"]) for r in merged if r["i"] == i][:k] for i, (_, k) in enumerate(wanted)]


class _Sums:
    """Counts, coordinate sums and costs of every model's clusters, added up over blocks of vectors.

    Distances are those of the final labels. Without `with_cost`, costs are 0.
    """

    def __init__(self, models: Sequence[Model], columns: Sequence[str], with_cost: bool):
        self.plans = [([columns.index(f) for f in m.features], np.asarray(m.centres, dtype=float)) for m in models]
        self.width = max(len(m.features) for m in models)
        self.with_cost = with_cost
        # One row per cluster, model by model: count, cost, sums.
        self.firsts = np.cumsum([0, *[m.k for m in models]])
        self.table = np.zeros((self.firsts[-1], 2 + self.width))

    def add(self, block: np.ndarray) -> None:
        """`block` has one row per vector and the columns in the given order, each stored in one piece."""
        vectors = {}  # models of the same features share them
        for (positions, centres), first in zip(self.plans, self.firsts):
            if tuple(positions) not in vectors:
                vectors[tuple(positions)] = block if positions == list(range(block.shape[1])) else block.T[positions].T
            x = vectors[tuple(positions)]
            k = len(centres)
            lab = nearest(x, centres)
            out = self.table[first:first + k]
            out[:, 0] += np.bincount(lab, minlength=k)
            if self.with_cost:
                out[:, 1] += np.bincount(lab, weights=distances_to(x, centres[lab]), minlength=k)
            for j in range(len(positions)):
                out[:, 2 + j] += np.bincount(lab, weights=x[:, j], minlength=k)


def _columns(models: Sequence[Model]) -> list[str]:
    return list(dict.fromkeys(c for m in models for c in m.features))


def _partition_stats(models: Sequence[Model], with_cost: bool):
    """A mapInPandas function: per-partition counts, sums and costs of every model's clusters."""
    columns = _columns(models)
    width = max(len(m.features) for m in models)

    def run(batches):
        sums = _Sums(models, columns, with_cost)
        for pdf in batches:
            sums.add(np.asfortranarray(pdf[columns].to_numpy(dtype=float)))
        sizes = np.diff(sums.firsts)
        yield pd.DataFrame({"m": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
                            "c": np.concatenate([np.arange(k, dtype=np.int32) for k in sizes]),
                            "n": sums.table[:, 0].astype(np.int64), "cost": sums.table[:, 1],
                            **{f"s{j}": sums.table[:, 2 + j] for j in range(width)}})

    schema = "m int, c int, n long, cost double, " + ", ".join(f"s{j} double" for j in range(width))
    return run, schema, width


def cluster_stats(df: DataFrame, models: Sequence[Model], with_cost: bool = True) -> list[dict]:
    """Rows, coordinate sums and cost (if wanted, else 0) per (model, nearest centre), in one pass over `df`.

    Each task reduces its partition to k x d partial sums per model (map-side
    combine), so the shuffle carries a few hundred rows whatever the input size.
    """
    run, schema, width = _partition_stats(models, with_cost)
    rows = (df.select(*_columns(models)).mapInPandas(run, schema)
            .groupBy("m", "c")
            .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"),
                 *[F.sum(f"s{j}").alias(f"s{j}") for j in range(width)])
            .where("n > 0")
            .collect())
    return [r.asDict() for r in rows]


def costs(df: DataFrame, models: Sequence[Model]) -> list[float]:
    """Sum over rows of the squared distance to the nearest centre, per model, in one pass."""
    total = [0.0] * len(models)
    for r in cluster_stats(df, models):
        total[r["m"]] += r["cost"]
    return total


def packed_vectors(df: DataFrame, columns: Sequence[str]) -> RDD[bytes]:
    """The columns as blocks of doubles, column after column, of some thousand rows each.

    A pass over blocks costs a copy of their bytes; one over a persisted DataFrame converts every value anew.
    """
    def pack(batches):
        for batch in batches:
            data = b"".join(batch[c].to_numpy(zero_copy_only=False).astype(float).tobytes() for c in columns)
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

    return df.select(*columns).mapInArrow(pack, "block binary").rdd.map(lambda row: bytes(row["block"]))


def _packed_stats(blocks: RDD[bytes], columns: Sequence[str], models: Sequence[Model], with_cost: bool) -> list[np.ndarray]:
    """For each model a table with a row per cluster: count, cost, sums. Tasks send one table each."""
    def run(part):
        sums = _Sums(models, columns, with_cost)
        for block in part:
            sums.add(np.frombuffer(block).reshape((-1, len(columns)), order="F"))
        yield sums.table

    zero = _Sums(models, columns, with_cost)
    return np.split(blocks.mapPartitions(run).fold(zero.table, np.add), zero.firsts[1:-1])


def lloyd(df: DataFrame, models: Sequence[Model], steps: int,
          trace: list[list[float]] | None = None, tolerance: float = 0.0, with_cost: bool = False) -> list[Model]:
    """Run `steps` Lloyd steps on every model at once; return the moved models.

    A step assigns each row to its nearest centre (ties to the lowest index) and
    moves each centre to the mean of its rows; a centre without rows stays. A model
    is left out of further steps once none of its centres moved by more than
    `tolerance`; with 0, this leaves the result unchanged.
    The vectors are packed and kept once, and every step reads the packed ones. With `with_cost`,
    one more pass over them gives the moved models their costs.

    With `trace`, the cost of every model's centres after 0, 1, ..., `steps`
    steps is appended to it (one list per step). The assignment pass of a step
    already yields the cost of the centres it starts from, so only the final
    centres need one more pass.
    """
    current = [Model(m.name, tuple(m.features), [list(c) for c in m.centres]) for m in models]
    columns = _columns(current)
    blocks = packed_vectors(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    moving = list(range(len(current)))
    cost = [0.0] * len(current)
    try:
        for _ in range(steps):
            if moving:
                stats = _packed_stats(blocks, columns, [current[i] for i in moving], trace is not None)
                still = []
                for i, table in zip(moving, stats):
                    m = current[i]
                    cost[i] = float(table[:, 1].sum())
                    old = np.asarray(m.centres, dtype=float)
                    new = np.where(table[:, :1] > 0, table[:, 2:2 + len(m.features)] / np.maximum(table[:, :1], 1), old)
                    m.centres = new.tolist()
                    if (((new - old) ** 2).sum(axis=1) > tolerance**2).any():
                        still.append(i)
                moving = still
            if trace is not None:
                trace.append(list(cost))
        if trace is not None:
            if moving:
                for i, table in zip(moving, _packed_stats(blocks, columns, [current[i] for i in moving], True)):
                    cost[i] = float(table[:, 1].sum())
            trace.append(list(cost))
        if with_cost:
            for m, table in zip(current, _packed_stats(blocks, columns, current, True)):
                m.cost = float(table[:, 1].sum())
    finally:
        blocks.unpersist()
    return current


def given_start_models(df: DataFrame, specs: Sequence[tuple[str, Sequence[str], int]],
                       key: str = spec.KEY) -> list[Model]:
    """Starting models: for each (name, features, k), the first k distinct vectors."""
    starts = first_distinct_of_each(df, [(features, k) for _, features, k in specs], key)
    return [Model(name, tuple(features), centres) for (name, features, _), centres in zip(specs, starts)]


def fit_given_starts(df: DataFrame, specs: Sequence[tuple[str, Sequence[str], int]], steps: int,
                     key: str = spec.KEY, with_cost: bool = False) -> list[Model]:
    """Reproducible k-means for several (name, features, k) at once."""
    return lloyd(df, given_start_models(df, specs, key), steps, with_cost=with_cost)


def cost_sweep_given_starts(df: DataFrame, features: Sequence[str], lower: int, upper: int, steps: int,
                            key: str = spec.KEY) -> list[tuple[int, float]]:
    """Given-start k-means for every k in [lower, upper], all fitted in the same passes.

    The starting centres of k are the first k distinct vectors, so one search for
    the first `upper` vectors serves every k.
    """
    starts = first_distinct_vectors(df, features, upper, key)
    models = [Model(str(k), tuple(features), [list(c) for c in starts[:k]]) for k in range(lower, upper + 1)]
    fitted = lloyd(df, models, steps, with_cost=True)
    return [(k, m.cost) for k, m in zip(range(lower, upper + 1), fitted)]


def fit_mllib_many(df: DataFrame, specs: Sequence[tuple[str, Sequence[str], int]], seed: int = 1,
                   concurrency: int = FIT_CONCURRENCY, with_cost: bool = False) -> list[Model]:
    """MLlib fits with a seed and default settings, several at once.

    MLlib chooses the starting centres of each fit (k-means||), from a few driver threads side by
    side, which keeps the executors busy between one fit's small jobs. Its 20 iterations at most, until no centre of
    a fit moves by more than 1e-4, are then made for all fits in the same passes.

    The block solver chooses the same starts as the row solver, but reads the rows once for them and keeps the vectors in
    memory until they are found. Fits of the same features read one cached column of vectors; other fits read `df`
    itself, a few times, so the caller persists it.
    """
    uses = Counter(tuple(features) for _, features, _ in specs)
    vectors = {f: to_ml_vector(df.select(*f), f).select("features") for f in uses}
    shared = [vectors[f].persist(StorageLevel.MEMORY_AND_DISK) for f, n in uses.items() if n > 1]

    def fit(item):
        name, features, k = item
        model = KMeans(k=k, seed=seed, maxIter=0, solver="block").fit(vectors[tuple(features)])
        return Model(name, tuple(features), [[float(v) for v in c] for c in model.clusterCenters()])

    try:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            starts = list(pool.map(fit, specs))
    finally:
        for column in shared:
            column.unpersist()
    defaults = KMeans()
    return lloyd(df, starts, defaults.getMaxIter(), tolerance=defaults.getTol(), with_cost=with_cost)


def cost_sweep_mllib(df: DataFrame, features: Sequence[str], lower: int, upper: int,
                     seed: int = 1) -> list[tuple[int, float]]:
    """MLlib k-means for every k in [lower, upper]; costs from the returned centres, in one pass."""
    models = fit_mllib_many(df, [(str(k), features, k) for k in range(lower, upper + 1)], seed, with_cost=True)
    return [(k, m.cost) for k, m in zip(range(lower, upper + 1), models)]
