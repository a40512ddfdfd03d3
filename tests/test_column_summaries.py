"""The summary report: moments and approximate quartiles of many columns."""

from __future__ import annotations

import math

import numpy as np
import pytest

from segmint.operators import reports
from segmint.operators.quantiles import exact_quantiles
from segmint.plans import preparation


def test_quartiles_of_many_parts_stay_within_the_rank_error(spark):
    n, accuracy = 40_000, 50
    rows = spark.range(0, n, 1, 7).selectExpr("cast(id * 7919 % 40009 as double) mixed", "cast(id as double) sorted", "cast(id % 3 as double) few")
    data = rows.toPandas()
    report = {r["summary"]: r for r in reports.summary_stats(rows, accuracy=accuracy).collect()}
    for name in rows.columns:
        values = np.sort(data[name].to_numpy())
        assert report["count"][name] == n
        assert (report["mean"][name], report["stddev"][name]) == pytest.approx((values.mean(), values.std(ddof=1)))
        assert (report["min"][name], report["max"][name]) == (values[0], values[-1])
        for q, quartile in zip((0.25, 0.5, 0.75), ("25%", "50%", "75%")):
            found, rank = report[quartile][name], math.ceil(q * n)
            assert found in values
            assert np.searchsorted(values, found) + 1 <= rank + n / accuracy
            assert np.searchsorted(values, found, "right") >= rank - n / accuracy


def test_missing_values_single_values_and_constants(spark):
    rows = [(None, 0.1, float("nan"), 5), (None, 0.1, 2.0, None), (None, 0.1, None, 3)]
    df = spark.createDataFrame(rows, "none int, same double, one double, two int").repartition(3)
    report = {r["summary"]: r[1:] for r in reports.summary_stats(df).collect()}
    assert list(report) == list(reports.STATISTICS)
    assert report["count"] == (0, 3, 1, 2)
    assert report["mean"] == (None, pytest.approx(0.1), 2.0, 4.0)
    assert report["stddev"] == (None, pytest.approx(0.0), None, pytest.approx(math.sqrt(2)))
    assert report["min"] == report["25%"] == report["50%"] == (None, 0.1, 2.0, 3.0)
    assert report["75%"] == report["max"] == (None, 0.1, 2.0, 5.0)


def test_a_table_without_rows_has_counts_of_zero(spark):
    report = reports.summary_stats(spark.createDataFrame([], "a double, b long")).collect()
    assert [tuple(r) for r in report] == [("count", 0.0, 0.0), *[(s, None, None) for s in reports.STATISTICS[1:]]]


def test_each_column_is_read_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    reports.summary_stats(spark.range(1000).mapInArrow(counted, "id long")).collect()
    assert read.value == 1000


def test_exact_summary_reads_the_extract_once(spark, small_dir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = preparation.kpis(spark, small_dir)
    monkeypatch.setattr(preparation, "kpis", lambda *_: rows.mapInArrow(counted, rows.schema))
    assert preparation.summary_stats_exact(spark, small_dir).count() == 8
    assert read.value == rows.count()


def test_exact_quantiles_narrow_their_ranges_in_few_passes(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    x = np.concatenate([np.random.default_rng(3).lognormal(3, 2, 4000), -np.random.default_rng(4).random(500), np.zeros(1500)])
    rows = spark.createDataFrame([(float(v), float(v > 9), 7.0) for v in x], "x double, flag double, same double").repartition(3)
    found = exact_quantiles(rows.mapInArrow(counted, rows.schema), rows.columns, [0.1, 0.5, 0.9])
    assert found == {(c, q): float(np.sort(v)[math.ceil(q * 6000) - 1]) for c, v in (("x", x), ("flag", x > 9), ("same", x * 0 + 7)) for q in (0.1, 0.5, 0.9)}
    assert read.value <= 5 * 6000  # one pass for the extremes


@pytest.mark.parametrize("values", [[math.inf, -math.inf, 0.0, -0.0, 5e-324, -5e-324, 1.7e308, None], [-0.0, 0.0], [1.0, 1.0000000000000002], [None, None], []])
def test_exact_quantiles_of_extreme_values(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x double").repartition(2)
    there = sorted(v for v in values if v is not None)
    assert exact_quantiles(rows, ["x"], [0.0, 0.3, 0.5, 1.0]) == {("x", q): there[max(1, math.ceil(q * len(there))) - 1] if there else None for q in (0.0, 0.3, 0.5, 1.0)}
