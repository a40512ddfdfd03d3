"""Segment numbers kept over a refit, and threshold rules that describe segments."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from segmint import spec
from segmint.operators.renumber import best_matching, kept_numbers
from segmint.operators.rules import Node, cut_back
from segmint.plans import labelled, segmentation
from segmint.plans.common import kpis


@pytest.mark.parametrize("rows, columns, most", [(5, 5, 3), (5, 5, 1), (5, 5, 10**9), (3, 6, 2), (1, 1, 4)])
def test_matching_is_the_best_and_the_first_of_equally_good_ones(rows, columns, most):
    rng = random.Random(rows * most)
    for _ in range(60):
        gains = [[rng.randint(0, most) for _ in range(columns)] for _ in range(rows)]
        kept = lambda order: sum(g[j] for g, j in zip(gains, order))
        expected = min(itertools.permutations(range(columns), rows), key=lambda order: (-kept(order), order))
        assert best_matching(gains) == list(expected)


def test_keys_count_once_and_only_with_a_valid_earlier_number(spark):
    new = [(1, 0)] * 50 + [(2, 1), (3, 1), (3, 0), (4, 1), (5, 2), (6, 2), (7, 2), (None, 2)]
    old = [(1, 2), (2, 2), (3, 2), (4, 0), (5, None), (6, 9), (7, -1)]
    # New label 0 keeps keys 1 and 3 as 2; new label 1 would keep 2 and 3 as 2, or 4 as 0.
    table = lambda rows: spark.createDataFrame(rows, "user_id long, c int")
    assert kept_numbers(table(new), table(old), {"c": 3}) == {"c": [2, 0, 1]}
    assert kept_numbers(table(new).limit(0), table(old), {"c": 3}) == {"c": [0, 1, 2]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_refit_changes_numbers_only(spark, tmp_path, scale):
    data_dir = os.path.join(data_root(), scale)
    kept = segmentation.refit_stable_segments(spark, data_dir, str(tmp_path / "kept"))
    assert kept.dtypes == [("user_id", "bigint"), *[(c, "int") for c in spec.LABELS]]
    fitted = segmentation.segment_subscribers_seeded(spark, data_dir, str(tmp_path / "fitted"))
    centres = lambda run: {(r.dimension, tuple(r.centre)): r.cluster for r in spark.read.parquet(str(tmp_path / run / "model" / "segment_centres")).collect()}
    before, after = centres("fitted"), centres("kept")
    assert before.keys() == after.keys()
    numbers = {(d, before[d, c]): n for (d, c), n in after.items()}
    renumber = lambda r: (r.user_id, *[numbers[d.name, r[d.label]] for d in spec.CLUSTERED_DIMENSIONS])
    assert sorted(map(renumber, fitted.collect())) == sorted(map(tuple, kept.collect()))
    previous = labelled.current_labels(spark, data_dir)
    for d in spec.CLUSTERED_DIMENSIONS:
        same = lambda rows: rows.join(previous.select("user_id", F.col(d.label).alias("old")), "user_id").where(F.col(d.label) == F.col("old")).select("user_id").distinct().count()
        assert same(kept) >= same(fitted)
        report = spark.read.parquet(str(tmp_path / "kept" / f"profile_{d.name}")).collect()
        assert {r[d.label]: r["count"] for r in report} == {r[d.label]: r["count"] for r in kept.groupBy(d.label).count().collect()}


def test_cutting_back_keeps_the_leaves_that_help_most():
    leaf = Node
    small = Node(50, "a", 1.0, leaf(30), leaf(22))
    large = Node(40, "b", 2.0, leaf(35), leaf(33))
    tree = Node(60, "a", 5.0, small, large)
    three = cut_back(tree, 3)
    assert (three.right_rows, three.low.feature, three.high.feature) == (118, None, "b")
    assert cut_back(tree, 1).feature is None and cut_back(tree, 9).right_rows == 120


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_row_meets_one_rule_and_most_get_their_segment(spark, tmp_path, scale):
    data_dir = os.path.join(data_root(), scale)
    rules = segmentation.segment_rules(spark, data_dir, str(tmp_path / "rules")).collect()
    rows = spark.read.parquet(str(tmp_path / "rules" / "labelled")).toPandas()
    assert len(rows) == kpis(spark, data_dir).where("user_id is not null").count()
    for d in spec.CLUSTERED_DIMENSIONS:
        own = [r for r in rules if r.dimension == d.name]
        assert 0 < len(own) <= 40 and {c.feature for r in own for c in r.conditions} <= set(d.features)
        met, right = 0, 0
        for r in own:
            inside = rows[d.label] >= 0
            for c in r.conditions:
                inside &= (rows[c.feature] > (float("-inf") if c.lower is None else c.lower)) & (rows[c.feature] <= (float("inf") if c.upper is None else c.upper))
            counts = rows[inside][d.label].value_counts()
            assert inside.sum() == r.rows and r.cluster == min(counts[counts == counts.max()].index)
            assert r.share == pytest.approx(counts.max() / r.rows)
            met, right = met + inside.astype(int), right + counts.max()
        assert (met == 1).all()
        assert right >= 0.65 * len(rows)
