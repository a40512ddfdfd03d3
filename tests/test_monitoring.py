"""Drift, correlations, the monthly trend and the stream of segment changes, against SQL and plain Python."""

from __future__ import annotations

import datetime
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from segmint import spec
from segmint.operators import prepare as prep
from segmint.operators.drift import distribution_gaps
from segmint.operators.history import with_previous
from segmint.operators.updates import merge_updates
from segmint.plans import monitoring
from segmint.plans.scoring import read_model, score
from segmint.sources.tables import read_table
from segmint.streaming import changes

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
@pytest.mark.parametrize("name", ["feature_drift", "feature_correlations", "segment_follow_up"])
def test_job_matches_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    found = getattr(monitoring, name)(spark, data_dir)
    assert_same_rows(found, getattr(monitoring, f"{name.upper()}_SQL"), data_dir, rel=1e-7)


def test_gaps_equal_those_of_sorted_columns(spark):
    rng = np.random.default_rng(8)
    whole, parts = rng.integers(0, 40, 900) / 4, {"a": rng.integers(0, 50, 300) / 4, "b": np.full(7, 3.0), "c": np.array([-5.0])}
    sample = spark.createDataFrame([(float(v), 1.0) for v in whole], "x double, same double").repartition(3)
    others = spark.createDataFrame([(g, float(v), 1.0) for g, values in parts.items() for v in values], "part string, x double, same double")
    found = {(r.part, r.feature): (r.rows, r.distance) for r in distribution_gaps(sample, others, "part", ["x", "same"]).collect()}
    for part, values in parts.items():
        at = np.unique(np.concatenate([whole, values]))
        gap = np.abs((whole[:, None] <= at).mean(0) - (values[:, None] <= at).mean(0)).max()
        assert found[part, "x"] == (len(values), pytest.approx(gap)) and found[part, "same"] == (len(values), 0)
    assert distribution_gaps(sample, others.limit(0), "part", ["x"]).count() == 0


@SCALES
def test_trend_counts_the_snapshot_of_each_month(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    extract, updates, model = read_table(spark, data_dir, "subscriber_kpis"), read_table(spark, data_dir, "kpi_updates"), read_model(spark, data_dir)
    found = {(r.month, r.dimension, r.cluster): (r.subscribers, r.change) for r in monitoring.monthly_segment_trend(spark, data_dir).collect()}
    months = sorted({m for m, _, _ in found})
    assert len(months) > 1 and len(found) == 40 * len(months)
    before = None
    for month in [None, *months]:
        rows = extract
        if month:
            end = datetime.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
            rows = merge_updates(extract, updates.where(F.col("measured_at") < F.lit(end))).drop("update_id")
        labels = score(prep.prepare_kpis(rows), model).distinct().collect()
        counts = {(d.name, c): len({r[spec.KEY] for r in labels if r[d.label] == c}) for d in spec.CLUSTERED_DIMENSIONS for c in model[d.name].clusters}
        if month:
            assert {k: found[month, *k] for k in counts} == {k: (n, n - before[k]) for k, n in counts.items()}
        before = counts


def test_trend_reads_the_updates_once(spark, small_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    updates, model = read_table(spark, small_dir, "kpi_updates"), read_model(spark, small_dir)
    found = monitoring.segment_trend(read_table(spark, small_dir, "subscriber_kpis"), updates.mapInArrow(counted, updates.schema), model)
    assert found.count() and read.value == updates.count()


def test_subscribers_count_once_in_each_month_of_their_segment(spark):
    rows = [(1, 0, 2, 5), (1, 0, 2, 5), (1, 1, 3, 5), (1, 0, 1, 6), (2, 0, 1, 5), (2, 2, 4, 5), (3, 0, 4, 5), (3, None, 2, 5), (4, 1, 2, 6), (4, 3, 4, None)]
    labelled = spark.createDataFrame(rows, f"user_id int, since int, until int, {spec.LABELS[0]} int").withColumns({c: F.lit(0) for c in spec.LABELS[1:]})
    found = monitoring.subscribers_by_month(labelled.repartition(3), 3)
    assert {r.cluster: r[2:] for r in found.collect() if r.dimension == "cpx"} == {5: (2, 1, 2, 1), 6: (1, 1, 0, 0), None: (0, 0, 0, 1)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan  # these sort the rows of all subscribers


def test_previous_rows_cross_days(spark):
    start = datetime.datetime(2026, 10, 1)
    rows = [(key, start + datetime.timedelta(hours=h), i) for i, (key, h) in enumerate([(1, 0), (1, 5), (1, 6), (1, 30), (1, 80), (1, 81), (2, 3), (2, 100)])]
    table = spark.createDataFrame(rows, "key long, at timestamp, n int").repartition(3)
    found = with_previous(table, "key", ["at", "n"], F.struct("n")).orderBy("n").collect()
    assert [r.previous and r.previous.n for r in found] == [None, 0, 1, 2, 3, 4, None, 6]


@pytest.mark.parametrize("scale,order", [("sf0.001", "arrival"), ("odd", "reversed")])
def test_changes_do_not_depend_on_how_the_feed_arrives(spark, tmp_path, scale, order):
    """The feed comes in three files with overlaps, and the stream stops after the first and starts again."""
    data_dir, feed = os.path.join(data_root(), scale), tmp_path / "data" / "kpi_updates.parquet"
    os.makedirs(feed)
    for name in ("subscriber_kpis", "feature_scaling", "segment_centres"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), tmp_path / "data" / f"{name}.parquet")
    updates = read_table(spark, data_dir, "kpi_updates").withColumn("part", F.ntile(3).over(monitoring.Window.orderBy("arrived_at")))
    numbers = [1, 2, 3] if order == "arrival" else [3, 2, 1]
    for step, number in enumerate(numbers):
        rows = updates.where((F.col("part") == number) | (F.col("update_id") % 50 == 0)).drop("part")  # some messages come again
        rows.coalesce(1).write.parquet(str(tmp_path / f"part{step}"))
        (part,) = (tmp_path / f"part{step}").glob("*.parquet")
        shutil.copy(part, feed / f"{step}.parquet")
        if step != 1:
            found = changes.stream_segment_changes(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert_same_rows(found, changes.STREAM_SEGMENT_CHANGES_SQL, data_dir)
    again = changes.stream_segment_changes(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert_same_rows(again, changes.STREAM_SEGMENT_CHANGES_SQL, data_dir)
