"""K-means steps read their rows once, and the steps of several fits share their passes."""

from __future__ import annotations

import pytest
from pyspark.ml.clustering import KMeans

from segmint.operators import kmeans as km
from segmint.operators.features import to_ml_vector


@pytest.fixture
def points(spark):
    return spark.range(1000).selectExpr("id user_id", "cast(id * 7 % 97 as double) x", "cast(id * 5 % 89 as double) y")


def test_steps_read_the_rows_once(spark, points):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = points.select("x", "y").mapInArrow(counted, "x double, y double")
    start = km.Model("one", ("x", "y"), [[0.0, 0.0], [50.0, 50.0], [90.0, 10.0]])
    (moved,) = km.lloyd(rows, [start], 5)
    assert read.value == 1000
    assert moved.centres != start.centres


def test_starts_and_costs_of_all_models_come_from_one_pass_each(spark, points):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = points.mapInArrow(counted, "user_id long, x double, y double")
    specs = [("xy", ("x", "y"), 5), ("y", ("y",), 7), ("x", ("x",), 3)]
    fitted = km.fit_given_starts(rows, specs, 3, with_cost=True)
    assert read.value == 2000  # the starting centres, then the packed vectors
    assert [m.cost for m in fitted] == pytest.approx(km.costs(points, fitted))


def test_starts_are_the_first_distinct_vectors_by_key_and_elements(spark):
    rows = [(None, 0.0, 0.0), (7, 3.0, 1.0), (2, 5.0, 2.0), (2, 4.0, 9.0), (2, 5.0, 1.0), (3, 4.0, 9.0), (9, 8.0, 8.0)]
    df = spark.createDataFrame(rows, "user_id long, x double, y double").repartition(3)
    starts = km.given_start_models(df, [("xy", ("x", "y"), 4), ("y", ("y",), 9), ("yx", ("y", "x"), 2)])
    assert [m.centres for m in starts] == [[[4.0, 9.0], [5.0, 1.0], [5.0, 2.0], [3.0, 1.0]], [[1.0], [2.0], [9.0], [8.0], [0.0]], [[1.0, 5.0], [2.0, 5.0]]]


def test_a_model_of_some_columns_gets_its_own(points):
    """Models that use other columns, or the same ones in another order, are fitted as if they were alone."""
    models = [km.Model("xy", ("x", "y"), [[0.0, 5.0], [60.0, 50.0]]), km.Model("yx", ("y", "x"), [[5.0, 0.0], [50.0, 60.0]]),
              km.Model("y", ("y",), [[3.0], [40.0], [80.0]])]
    together = km.lloyd(points, models, 4)
    assert [m.centres for m in together] == [km.lloyd(points, [m], 4)[0].centres for m in models]
    assert together[0].centres == [pytest.approx(c[::-1]) for c in together[1].centres]


def test_seeded_fits_share_their_steps(points, monkeypatch):
    """All fits make their steps in the same passes, and end where MLlib ends with the same seed."""
    together = []
    plain = km.lloyd
    monkeypatch.setattr(km, "lloyd", lambda df, models, *args, **kwargs: together.append(len(models)) or plain(df, models, *args, **kwargs))
    rows = points.persist()
    fitted = km.fit_mllib_many(rows, [("3", ("x", "y"), 3), ("5", ("x", "y"), 5)], seed=1)
    assert together == [2]
    vectors = to_ml_vector(rows.select("x", "y"), ["x", "y"]).select("features").persist()
    for m in fitted:
        for found, wanted in zip(m.centres, KMeans(k=m.k, seed=1).fit(vectors).clusterCenters(), strict=True):
            assert found == pytest.approx(list(wanted))


def test_seeded_starts_keep_their_vectors_in_memory(points, monkeypatch):
    """MLlib's block solver does so while it looks for starts; the row solver decodes every vector anew in each pass."""
    solvers = []

    class Recorded(KMeans):
        def fit(self, dataset, params=None):
            solvers.append(self.getSolver())
            return super().fit(dataset, params)

    monkeypatch.setattr(km, "KMeans", Recorded)
    km.fit_mllib_many(points.persist(), [("3", ("x", "y"), 3), ("2", ("x",), 2)], seed=1)
    assert solvers == ["block", "block"]
