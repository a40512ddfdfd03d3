"""How the windows of leaked benchmark items are compared."""

from __future__ import annotations

from segmint.llm.decontaminate import window_shingles


def test_places_of_windows_are_not_broadcast(spark, tmp_path, capsys):
    """A stored table of few windows looks small, but has a place for every shingle of each."""
    spark.createDataFrame([(1, 7, 0, 3, 5), (1, 7, 2, 3, 5)], "text_key long, item long, start int, length long, size int").write.parquet(str(tmp_path / "windows"))
    spark.createDataFrame([(1, 9, at, 5, 100 + at) for at in range(1, 6)], "text_key long, n_words int, at int, size int, hash long").write.parquet(str(tmp_path / "held"))
    found = window_shingles(spark.read.parquet(str(tmp_path / "windows")), spark.read.parquet(str(tmp_path / "held")))
    assert sorted((r.start, r.hash) for r in found.collect()) == [(0, 101), (0, 102), (0, 103), (2, 103), (2, 104), (2, 105)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
