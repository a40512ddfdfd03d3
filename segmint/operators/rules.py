"""Describe clusters by a few threshold rules, for people and systems that do not have the model.

An MLlib decision tree learns to predict the cluster from plain values. It is grown larger than wanted
and then cut back to the given number of leaves, in the way that leaves most rows with the
right cluster. Each leaf is a rule: a lower and an upper limit for some of the features.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.operators.features import to_ml_vector

DEPTH = 9
BINS = 128
CONDITIONS = "array<struct<feature:string,lower:double,upper:double>>"


@dataclass
class Node:
    """A rule, or a question: up to `threshold`, `low` goes on, above it `high`."""

    right_rows: float  # rows that have the most frequent cluster
    feature: str | None = None
    threshold: float = math.nan
    low: Node | None = None
    high: Node | None = None


def grow_tree(rows: DataFrame, label: str, k: int, features: Sequence[str], folder: str) -> Node:
    """Fit a tree that predicts `label` (0 to k - 1) from `features`; the MLlib model is kept in `folder`."""
    classes = {"ml_attr": {"type": "nominal", "num_vals": max(k, 2)}}
    known = rows.select(F.col(label).cast("double").alias("wanted", metadata=classes), *[F.col(f).cast("double").alias(f) for f in features])
    tree = DecisionTreeClassifier(labelCol="wanted", featuresCol="values", maxDepth=DEPTH, maxBins=BINS, seed=1)
    tree.fit(to_ml_vector(known, features, "values")).write().overwrite().save(folder)
    saved = {r.id: r for r in rows.sparkSession.read.parquet(f"{folder}/data").collect()}  # fewer than 2 ** (DEPTH + 1) nodes

    def build(at: int) -> Node:
        r = saved[at]
        if r.leftChild < 0:
            return Node(max(r.impurityStats))
        return Node(max(r.impurityStats), features[r.split.featureIndex], r.split.leftCategoriesOrThreshold[0], build(r.leftChild), build(r.rightChild))

    return build(0)


def cut_back(tree: Node, leaves: int) -> Node:
    """The tree with at most `leaves` leaves that gives most rows their most frequent cluster."""
    def options(node: Node) -> list[Node]:
        """The best tree below a node with 1, 2, ... leaves."""
        best = [Node(node.right_rows)]
        if node.feature:
            lows, highs = options(node.low), options(node.high)
            for count in range(2, min(leaves, len(lows) + len(highs)) + 1):
                pairs = [(lows[a - 1], highs[count - a - 1]) for a in range(max(1, count - len(highs)), min(len(lows), count - 1) + 1)]
                low, high = max(pairs, key=lambda p: p[0].right_rows + p[1].right_rows)
                best.append(Node(low.right_rows + high.right_rows, node.feature, node.threshold, low, high))
        return best

    return max(options(tree), key=lambda t: t.right_rows)  # of equally good ones the smallest


def rule_limits(tree: Node) -> list[list[tuple[str, float | None, float | None]]]:
    """The limits (feature, lower, upper) of each rule, from the lowest leaf to the highest."""
    rules = []

    def visit(node: Node, limits: Mapping[str, tuple[float | None, float | None]]) -> None:
        if not node.feature:
            rules.append([(f, *limit) for f, limit in limits.items()])
            return
        lower, upper = limits.get(node.feature, (None, None))
        visit(node.low, {**limits, node.feature: (lower, node.threshold)})
        visit(node.high, {**limits, node.feature: (node.threshold, upper)})

    visit(tree, {})
    return rules


def rules_met(tree: Node, values: Mapping[str, np.ndarray], rows: int) -> np.ndarray:
    """For each of the rows, the number of the rule that it meets, in the order of `rule_limits`."""
    numbers = itertools.count()

    def visit(node: Node) -> np.ndarray | int:
        if not node.feature:
            return next(numbers)
        low, high = visit(node.low), visit(node.high)
        return np.where(values[node.feature] <= node.threshold, low, high)

    return np.broadcast_to(visit(tree), rows)


def describe_rules(rows: DataFrame, trees: Mapping[str, tuple[str, Node]]) -> DataFrame:
    """One row per rule: (dimension, rule, conditions, cluster, rows, share), from one pass over `rows`.

    `trees` has the label column and the tree of each dimension. `cluster` is the most frequent label of the rule's rows, on a
    tie the lowest, and `share` the part of them that has it.
    """
    limits = [(name, i, r) for name, (_, tree) in trees.items() for i, r in enumerate(rule_limits(tree))]
    features = list(dict.fromkeys(f for _, _, r in limits for f, _, _ in r))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            values = {f: batch[f].to_numpy(zero_copy_only=False) for f in features}
            for name, (label, tree) in trees.items():
                pairs = (rules_met(tree, values, batch.num_rows).astype(np.int64) << 32) + batch[label].to_numpy(zero_copy_only=False)
                for pair, n in zip(*np.unique(pairs, return_counts=True)):
                    found[name, int(pair) >> 32, int(pair) & 0xFFFFFFFF] += int(n)
        rows = [(*key, n) for key, n in found.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(counted.names, r)) for r in rows], counted)

    counted = pa.schema([("dimension", pa.string()), ("rule", pa.int32()), ("cluster", pa.int32()), ("n", pa.int64())])
    counts = (rows.select(*features, *[label for label, _ in trees.values()]).mapInArrow(count, "dimension string, rule int, cluster int, n long")
              .groupBy("dimension", "rule", "cluster").agg(F.sum("n").alias("n")))
    best = counts.groupBy("dimension", "rule").agg(F.max(F.struct("n", (-F.col("cluster")).alias("minus"))).alias("best"), F.sum("n").alias("rows"))
    conditions = rows.sparkSession.createDataFrame(limits, f"dimension string, rule int, conditions {CONDITIONS}")
    return best.join(conditions, ["dimension", "rule"]).select(
        "dimension", "rule", "conditions", (-F.col("best.minus")).alias("cluster"), "rows", (F.col("best.n") / F.col("rows")).alias("share"))
