"""End-to-end segmentation, snapshot merge and the streaming jobs on the smallest scale."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import _norm, assert_same_rows
from segmint import spec
from segmint.plans import features, preparation, scoring, segmentation
from segmint.plans.common import kpis, selected, standard_features
from segmint.streaming import updates as streams


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def seeded(spark, small_dir):
    out = _fresh()
    return out, segmentation.segment_subscribers_seeded(spark, small_dir, out)


def test_seeded_segmentation_outputs(spark, small_dir, seeded):
    out, table = seeded
    assert table.columns == [*spec.SELECTED_COLUMNS, *spec.LABELS]
    keyed = selected(kpis(spark, small_dir)).where(F.col(spec.KEY).isNotNull()).count()
    assert table.count() == keyed
    assert sorted(os.listdir(out)) == ["cross_counts", "labelled", "model", "profile_All", "profile_cpx",
                                       "profile_usage", "summary"]
    for d in spec.CLUSTERED_DIMENSIONS:
        labels = [r[0] for r in table.select(d.label).distinct().collect()]
        assert all(0 <= v < d.k for v in labels)
    assert spark.read.parquet(os.path.join(out, "summary")).count() == 8


def test_rerun_replaces_outputs(spark, small_dir):
    out = _fresh()
    first = segmentation.segment_subscribers_seeded(spark, small_dir, out)
    rows = sorted(first.select(spec.KEY, *spec.LABELS).collect(), key=str)
    # The first result reads files that the re-run replaces, so it is collected before.
    again = segmentation.segment_subscribers_seeded(spark, small_dir, out)
    assert sorted(again.select(spec.KEY, *spec.LABELS).collect(), key=str) == rows
    assert spark.read.parquet(os.path.join(out, "cross_counts")).agg(F.sum("count")).first()[0] == len(rows)


def test_mllib_segmentation_labels_are_nearest_centres(spark, small_dir):
    table = segmentation.segment_subscribers(spark, small_dir, _fresh(), report_format="csv")
    assert table.count() == selected(kpis(spark, small_dir)).where(F.col(spec.KEY).isNotNull()).count()
    same_vectors = table.groupBy(*spec.USAGE_FEATURES).agg(F.countDistinct("cluster_usage").alias("n"))
    assert same_vectors.where("n > 1").count() == 0


def test_bad_arguments_fail_before_work(spark, small_dir):
    with pytest.raises(ValueError):
        segmentation.segment(kpis(spark, small_dir), _fresh(), segmentation.SegmentationSettings(fit="other"))
    with pytest.raises(ValueError):
        segmentation.segment(kpis(spark, small_dir), _fresh(),
                             segmentation.SegmentationSettings(report_format="xlsx"))


def test_standardized_features_have_zero_mean_unit_sd(spark, small_dir):
    rows = standard_features(selected(kpis(spark, small_dir))).rows
    stats = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(spec.ALL_FEATURES)],
                     *[F.stddev(c).alias(f"s{i}") for i, c in enumerate(spec.ALL_FEATURES)]).first()
    for i in range(len(spec.ALL_FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert stats[f"s{i}"] == pytest.approx(1.0) or stats[f"s{i}"] == 0.0


def test_pca_jobs_are_consistent(spark, small_dir):
    var = [r["explained"] for r in features.pca_variance(spark, small_dir).orderBy("component").collect()]
    assert var == sorted(var, reverse=True) and sum(var) <= 1 + 1e-9
    load = features.pca_loadings(spark, small_dir).collect()
    for j in (1, 2, 3):
        assert sum(r["loading"] ** 2 for r in load if r["component"] == j) == pytest.approx(1.0)


def test_snapshot_merge_then_segmentation(spark, small_dir):
    out = _fresh()
    table = segmentation.segment_current_snapshot(spark, small_dir, out)
    snapshot = spark.read.parquet(os.path.join(out, "snapshot"))
    assert table.count() == snapshot.where(F.col(spec.KEY).isNotNull()).count()


def test_stream_merge_equals_batch_merge_and_resumes(spark, small_dir):
    out = _fresh()
    first = streams.stream_merge_kpi_updates(spark, small_dir, out)
    assert_same_rows(first, segmentation.MERGE_KPI_UPDATES_SQL, small_dir)
    again = streams.stream_merge_kpi_updates(spark, small_dir, out)  # restart: nothing new to apply
    assert again.count() == first.count()


def test_stream_scores_once_per_message_and_resumes(spark, small_dir):
    out = _fresh()
    scored = streams.stream_score_updates(spark, small_dir, out)
    assert_same_rows(scored, streams.STREAM_SCORE_UPDATES_SQL, small_dir)
    assert streams.stream_score_updates(spark, small_dir, out).count() == scored.count()


def test_stream_counts_sum_to_scored_messages(spark, small_dir):
    counts = streams.stream_segment_counts(spark, small_dir, _fresh())
    scored = streams.stream_score_updates(spark, small_dir, _fresh()).count()
    for d in ("cpx", "usage", "All"):
        assert counts.where(F.col("dimension") == d).agg(F.sum("updates")).first()[0] == scored


def test_summary_reports_agree_outside_quartiles(spark, small_dir):
    approx = {r["summary"]: r for r in preparation.summary_stats(spark, small_dir).collect()}
    exact = {r["summary"]: r for r in preparation.summary_stats_exact(spark, small_dir).collect()}
    for stat in ("count", "mean", "stddev", "min", "max"):
        for c in spec.SELECTED_COLUMNS:
            a, b = approx[stat][c], exact[stat][c]
            assert (a is None and b is None) or a == pytest.approx(b)


def test_scoring_plan_has_no_join_or_row_udf(spark, small_dir):
    plan = scoring.score_subscribers(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "EvalPython" not in plan
    assert "ReadSchema" in plan and "kek_4" not in plan.split("ReadSchema")[1].split("\n")[0]


def _feed_in_parts(small_dir: str, parts: int) -> str:
    """A copy of the tables whose update feed is a folder of `parts` files in arrival order.

    Rows are split by arrival, and every part's file is written after the one
    before it, so each micro-batch sees later arrivals than the last; copies of a
    message may land in different parts.
    """
    import shutil

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder = _fresh()
    for name in ("subscriber_kpis", "feature_scaling", "segment_centres", "segment_labels"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder)
    feed = pq.read_table(os.path.join(small_dir, "kpi_updates.parquet"))
    feed = feed.take(pc.sort_indices(feed, [("arrived_at", "ascending"), ("update_id", "ascending")]))
    target = os.path.join(folder, "kpi_updates.parquet")
    os.mkdir(target)
    step = -(-feed.num_rows // parts)
    for i in range(parts):
        pq.write_table(feed.slice(i * step, step), os.path.join(target, f"part-{i:05d}.parquet"))
    return folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("merge_every", [1, 3, 20])
def test_stream_merge_over_several_batches_equals_batch_merge(spark, scale, merge_every):
    from conftest import data_root
    data_dir = _feed_in_parts(os.path.join(data_root(), scale), 4)
    out = _fresh()
    streamed = streams.stream_merge_kpi_updates(spark, data_dir, out, merge_every)
    assert spark.read.parquet(os.path.join(out, "deltas")).agg(F.max("batch")).first()[0] == 3  # four micro-batches
    assert spark.read.parquet(os.path.join(out, "bases")).count() == 1 + 4 // merge_every  # the extract, then one per merge
    batch = segmentation.merge_kpi_updates(spark, data_dir, _fresh())

    def rows(df):
        return sorted((tuple(_norm(v) for v in r) for r in df.select(*streamed.columns).collect()), key=repr)

    assert rows(streamed) == rows(batch)
