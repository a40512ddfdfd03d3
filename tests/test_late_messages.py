"""Messages of a feed whose files do not arrive in order, and checks before any job."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators import prepare as prep
from segmint.operators.quality import input_check
from segmint.plans import segmentation
from segmint.plans.scoring import read_model, score
from segmint.streaming import updates as streams


@pytest.fixture(scope="module")
def split_feed(small_dir, tmp_path_factory):
    """The tables with the feed in four files, the newest messages first."""
    folder = tmp_path_factory.mktemp("feed")
    for name in os.listdir(small_dir):
        if name != "kpi_updates.parquet":
            os.symlink(os.path.join(small_dir, name), folder / name)
    feed = pq.read_table(os.path.join(small_dir, "kpi_updates.parquet")).sort_by([("arrived_at", "descending")])
    (folder / "kpi_updates.parquet").mkdir()
    for i in range(4):
        part = folder / "kpi_updates.parquet" / f"part-{i}.parquet"
        pq.write_table(feed.slice(i * (feed.num_rows // 4), feed.num_rows // 4 if i < 3 else None), part, coerce_timestamps="us")
        os.utime(part, (1_000_000 + i * 100,) * 2)
    return str(folder)


def test_no_message_is_too_late(spark, split_feed, tmp_path):
    messages = spark.read.parquet(f"{split_feed}/kpi_updates.parquet").where(f"{spec.KEY} is not null").select("update_id").distinct().count()
    for _ in range(2):  # the second run starts again from the checkpoint
        scored = streams.stream_score_updates(spark, split_feed, str(tmp_path / "scored"))
        assert scored.count() == scored.select("update_id").distinct().count() == messages


def test_messages_are_labelled_before_the_shuffle_that_finds_repeated_ones(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/kpi_updates.parquet").dropDuplicates(["update_id"])
    # Made up for the test: redelivered messages, one without a key and one without any value.
    kpis = [c for c in spec.REQUIRED_COLUMNS if c != spec.KEY]
    empty = feed.limit(1).withColumns({"update_id": F.lit(-1).cast("long"), spec.KEY: F.lit(5).cast("long"), **{c: F.lit(None).cast(feed.schema[c].dataType) for c in kpis}})
    feed = feed.unionByName(empty).unionByName(empty.withColumns({"update_id": F.lit(-2).cast("long"), spec.KEY: F.lit(None).cast("long")}))
    found = streams.scored_updates(spark, small_dir, feed.unionByName(feed.where("update_id % 3 = 0 or update_id < 0")).repartition(4))
    means = prep.fit_imputer(spark.read.parquet(f"{small_dir}/subscriber_kpis.parquet").select(*spec.REQUIRED_COLUMNS))
    once = score(prep.prepare_kpis(feed, means, ["update_id", "measured_at"]), read_model(spark, small_dir), keep=["update_id", spec.KEY, "measured_at"])
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("MapInArrow")  # from the top down


def test_empty_extract_has_no_rows(spark, small_dir):
    row = input_check(spark.read.parquet(f"{small_dir}/subscriber_kpis.parquet").limit(0)).first()
    assert (row.rows, row.repeated_rows, row.null_keys) == (0, 0, 0)


def test_arguments_are_checked_before_the_table_is_read(spark):
    with pytest.raises(ValueError):
        segmentation.segment_subscribers(spark, "/no/such/folder", "/no/out", report_format="no such format")
