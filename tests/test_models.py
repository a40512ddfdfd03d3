"""Scaling, k-means, PCA and one-hot on small inputs, against hand values and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from segmint.operators import features as feat
from segmint.operators import kmeans as km
from segmint.operators import pca as pca_ops

BLOBS = [(0.0, 0.0), (0.0, 2.0), (2.0, 0.0), (2.0, 2.0), (10.0, 10.0), (10.0, 12.0), (12.0, 10.0), (12.0, 12.0)]


@pytest.fixture(scope="module")
def blobs(spark):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(BLOBS)], "user_id bigint, x double, y double")


def test_scaler_moments(blobs):
    s = feat.fit_scaler(blobs, ["x", "y"])
    assert s.means["x"] == pytest.approx(6.0)
    assert s.stddevs["x"] == pytest.approx(5.451081, rel=1e-6)


def test_constant_column_and_single_row_scale_to_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    z = feat.standardize_columns(df, feat.fit_scaler(df, ["a", "b"])).collect()
    assert [tuple(r) for r in z] == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    one = spark.createDataFrame([(7.0,)], "a double")
    assert feat.standardize_columns(one, feat.fit_scaler(one, ["a"])).first()[0] == 0.0


def test_mllib_two_blobs(blobs):
    centres = sorted(km.fit_mllib(blobs, ["x", "y"], 2, seed=1))
    assert centres == [pytest.approx([1.0, 1.0]), pytest.approx([11.0, 11.0])]
    model = km.Model("b", ("x", "y"), centres)
    assert km.costs(blobs, [model]) == [pytest.approx(16.0)]
    assert sorted(km.sizes(blobs, model).values()) == [4, 4]


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    assert len(km.fit_mllib(df, ["a", "b"], 10, seed=1)) == 3


def _numpy_lloyd(x, keys, k, steps):
    order = np.lexsort(tuple(x[:, j] for j in reversed(range(x.shape[1]))) + (keys,))
    starts = []
    for i in order:
        if not any(np.array_equal(x[i], s) for s in starts):
            starts.append(x[i].copy())
        if len(starts) == k:
            break
    c = np.array(starts)
    for _ in range(steps):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(len(c)):
            if (lab == j).any():
                c[j] = x[lab == j].mean(axis=0)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, d.argmin(axis=1), d.min(axis=1).sum()


def test_given_starts_match_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(400, 3)) * 3, 1)
    x[50:60] = x[0]  # repeated vectors share a label
    keys = rng.integers(0, 150, size=400)  # repeated keys, made up for the test
    df = spark.createDataFrame([(int(k), *map(float, v)) for k, v in zip(keys, x)],
                               "user_id bigint, a double, b double, c double").repartition(4)
    (model,) = km.fit_given_starts(df, [("m", ("a", "b", "c"), 6)], 8)
    want_c, want_lab, want_cost = _numpy_lloyd(x, keys, 6, 8)
    assert np.allclose(np.array(model.centres), want_c)
    got = km.assign(df, model.features, model.centres, "p").select("a", "b", "c", "p").collect()
    lookup = {tuple(v): lab for v, lab in zip(map(tuple, x), want_lab)}
    assert all(lookup[(r["a"], r["b"], r["c"])] == r["p"] for r in got)
    assert km.costs(df, [model])[0] == pytest.approx(want_cost)


@pytest.mark.parametrize("steps", [0, 1, 5, 40])
def test_lloyd_trace_gives_the_cost_after_every_step(spark, steps):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(300, 2)) * 2, 1)
    keys = rng.integers(0, 100, size=300)  # repeated keys, made up for the test
    df = spark.createDataFrame([(int(k), *map(float, v)) for k, v in zip(keys, x)],
                               "user_id bigint, a double, b double").repartition(3)
    trace = []
    start = km.given_start_models(df, [("m", ("a", "b"), 5)])
    km.lloyd(df, start, steps, trace=trace)
    assert len(trace) == steps + 1
    for done, (cost,) in enumerate(trace):
        assert cost == pytest.approx(_numpy_lloyd(x, keys, 5, done)[2])
    assert all(b <= a + 1e-9 for (a,), (b,) in zip(trace, trace[1:]))


def test_sweep_shares_passes_and_matches_single_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)],
                               "user_id bigint, a double, b double")
    sweep = dict(km.cost_sweep_given_starts(df, ("a", "b"), 2, 5, 10))
    for k in (2, 5):
        (single,) = km.fit_given_starts(df, [("m", ("a", "b"), k)], 10)
        assert sweep[k] == pytest.approx(km.costs(df, [single])[0])
    total = float(((x - x.mean(axis=0)) ** 2).sum())
    assert all(c <= total + 1e-9 for c in sweep.values())


def test_pca_two_blobs(blobs):
    comps = pca_ops.fit_pca(blobs, ["x", "y"], 2)
    assert comps.explained == pytest.approx((51 / 52, 1 / 52))
    assert comps.loadings[:, 0] == pytest.approx([0.707107, 0.707107], rel=1e-6)
    proj = blobs.select("user_id", pca_ops.projection(comps)[0].alias("p")).orderBy("user_id").collect()
    assert proj[0]["p"] == pytest.approx(0.0)
    assert proj[-1]["p"] == pytest.approx(16.970563, rel=1e-6)


def test_pca_matches_numpy_eigh(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(500, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    comps = pca_ops.fit_pca(df, ["a", "b", "c", "d"], 3)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    idx = np.argsort(vals)[::-1][:3]
    for j, i in enumerate(idx):
        v = vecs[:, i] * np.sign(vecs[np.argmax(np.abs(vecs[:, i])), i])
        assert np.allclose(comps.loadings[:, j], v, atol=1e-6)
        assert comps.explained[j] == pytest.approx(vals[i] / vals.sum(), rel=1e-6)


def test_one_hot_drops_last_category(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 3)], "user_id bigint, band int")
    out = feat.one_hot(df, "band").orderBy("user_id").collect()
    assert [r["band"] for r in out] == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]
    assert feat.one_hot(df, "band").columns[-1] == "band"


@pytest.mark.parametrize("bad", [-1.0, 0.5])
def test_one_hot_rejects_invalid_indices(spark, bad):
    df = spark.createDataFrame([(1, 0.0), (2, bad)], "user_id bigint, band double")
    with pytest.raises(Exception):
        feat.one_hot(df, "band").collect()


def test_labelling_needs_no_shuffle_or_join(blobs):
    labelled = km.assign(blobs, ["x", "y"], [[1.0, 1.0], [11.0, 11.0]])
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "EvalPython" not in plan
    assert labelled.where(F.col("prediction") == 1).count() == 4


def test_first_vectors_are_distinct_and_ordered_by_key(spark):
    rows = [(5, 1.0, 2.0), (1, 3.0, 3.0), (2, 3.0, 3.0), (2, 0.0, 9.0), (2, 0.0, 1.0), (9, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "user_id bigint, x double, y double").repartition(3)
    assert km.first_distinct_vectors(df, ["x", "y"], 3) == [[3.0, 3.0], [0.0, 1.0], [0.0, 9.0]]
    assert len(km.first_distinct_vectors(df, ["x", "y"], 10)) == 4
