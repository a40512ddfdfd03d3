"""A feed that waits in many files is read in a few micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from segmint.streaming import changes
from segmint.streaming import updates as streams

FILES = 14


@pytest.fixture(scope="module")
def waiting_feed(small_dir, tmp_path_factory):
    """The tables with the feed in many files."""
    folder = tmp_path_factory.mktemp("waiting")
    for name in os.listdir(small_dir):
        if name != "kpi_updates.parquet":
            os.symlink(os.path.join(small_dir, name), folder / name)
    feed = pq.read_table(os.path.join(small_dir, "kpi_updates.parquet"))
    (folder / "kpi_updates.parquet").mkdir()
    step = -(-feed.num_rows // FILES)
    for i in range(FILES):
        pq.write_table(feed.slice(i * step, step), folder / "kpi_updates.parquet" / f"part-{i:02}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [changes.stream_segment_changes, streams.stream_segment_counts,
                                   streams.stream_score_updates, streams.stream_merge_kpi_updates])
def test_micro_batches_do_not_grow_with_the_files(spark, waiting_feed, small_dir, tmp_path, query):
    found = query(spark, waiting_feed, str(tmp_path / "parts"))
    whole = query(spark, small_dir, str(tmp_path / "whole"))
    commits = [name for name in os.listdir(tmp_path / "parts" / "checkpoint" / "commits") if name.isdigit()]
    assert 1 < len(commits) <= streams.BACKLOG_BATCHES
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
