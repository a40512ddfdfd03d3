"""Saved models, segment quality, and results of different data folders side by side."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import data_root
from segmint import spec
from segmint.operators import prepare as prep
from segmint.operators.kmeans import Model
from segmint.operators.separation import cluster_quality
from segmint.plans import features, labelled, saved_model, scoring, segmentation
from segmint.plans.common import kpis


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_saved_model_gives_the_labels_of_its_own_fit(spark, tmp_path, scale):
    data_dir = os.path.join(data_root(), scale)
    out = str(tmp_path)
    scored = segmentation.train_and_score_next_month(spark, data_dir, out)
    read = lambda name: spark.read.parquet(os.path.join(saved_model.model_folder(out), name))
    model = scoring.load_model(read("feature_scaling"), read("segment_centres"))
    own = scoring.score(prep.prepare_kpis(kpis(spark, data_dir)), model)
    seeded = segmentation.segment_subscribers_seeded(spark, data_dir, os.path.join(out, "seeded")).select(own.columns)
    key = lambda rows: sorted(map(tuple, rows))
    assert key(own.collect()) == key(seeded.collect())
    snapshot = segmentation.merge_kpi_updates(spark, data_dir, os.path.join(out, "snapshot")).drop("update_id")
    assert key(scored.collect()) == key(scoring.score(prep.prepare_kpis(snapshot), model).collect())

    fitted = {(r.dimension, r.position): r for r in features.scaler_fit(spark, data_dir).collect()}
    for r in read("feature_scaling").collect():
        assert (r.feature, r.logged) == (fitted[r.dimension, r.position].feature, fitted[r.dimension, r.position].logged)
        assert np.allclose([r.mean, r.stddev], [fitted[r.dimension, r.position].mean, fitted[r.dimension, r.position].stddev])
    quality = segmentation.segment_quality(spark, data_dir).groupBy("dimension").sum("cost", "count").collect()
    costs = {r.dimension: r.cost for r in read("fit_costs").collect()}
    assert {r.dimension for r in quality} == set(costs) == {"cpx", "usage", "All"}
    for r in quality:
        assert r["sum(cost)"] == pytest.approx(costs[r.dimension]) and r["sum(count)"] == own.count()


def test_constant_features_are_saved_and_scored(spark, tmp_path):
    rows = spark.createDataFrame([(i, 5.0 * (i % 2), 1.0) for i in range(8)], "user_id long, calls_sum double, lte_ratio double")
    from segmint.operators.features import fit_scaler
    scaler = fit_scaler(rows, ["calls_sum", "lte_ratio"])
    paths = saved_model.save_model(spark, str(tmp_path), scaler, {"usage": Model("usage", ("calls_sum", "lte_ratio"), [[-1.0, 0.0], [1.0, 0.0]], 0.5)})
    loaded = scoring.load_model(*(spark.read.parquet(paths[p]) for p in ("feature_scaling", "segment_centres")))["usage"]
    assert loaded.stddevs[1] == 0 and {r[0] for r in rows.select(loaded.z()[1]).collect()} == {0.0}


def test_silhouettes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 1, (300, 2)), rng.normal(4, 1, (198, 2)), [[50.0, 50.0]], [[0.0, 0.0]]])
    rows = spark.createDataFrame([tuple(map(float, v)) for v in x], "a double, b double").repartition(4)
    centres = np.array([[0.0, 0.0], [4.0, 4.0], [50.0, 50.0], [900.0, 900.0]])
    found = cluster_quality(rows, [Model("both", ("a", "b"), centres.tolist()), Model("one", ("a",), [[0.0]])]).collect()
    apart = ((x[:, None] - x[None]) ** 2).sum(2)
    labels = ((x[:, None] - centres[None]) ** 2).sum(2).argmin(1)
    for r in found[:-1]:
        values = []
        for i in np.flatnonzero(labels == r.cluster):
            own = (labels == r.cluster) & (np.arange(len(x)) != i)
            a = apart[i, own].mean() if own.any() else None
            b = min(apart[i, labels == c].mean() for c in set(labels) - {r.cluster})
            values.append(0 if a is None else (b - a) / max(a, b))
        assert r["count"] == len(values) and r.silhouette == pytest.approx(np.mean(values))
        assert r.cost == pytest.approx(((x[labels == r.cluster] - centres[r.cluster]) ** 2).sum())
    assert [r.cluster for r in found] == [0, 1, 2, 0] and found[2].silhouette == 0 and found[-1].silhouette is None


def test_results_of_two_data_folders_stay_apart(spark, small_dir):
    jobs = [labelled.result_roundtrip, labelled.report_roundtrip, segmentation.merge_kpi_updates]
    first = [(job(spark, small_dir), job) for job in jobs]
    counts = [df.count() for df, _ in first]
    for job in jobs:
        job(spark, os.path.join(data_root(), "odd")).count()
    assert [df.count() for df, _ in first] == counts and spec.KEY in first[0][0].columns
