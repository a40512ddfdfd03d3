"""Exact quantiles, label handling on skewed keys, report properties and sink round trips."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import numpy as np
import pytest

from segmint import spec
from segmint.operators import labels as lab
from segmint.operators import quality
from segmint.operators.quantiles import exact_quantiles
from segmint.plans import labelled
from segmint.sources import sinks


def _lower_quantile(values, q):
    v = np.sort(np.asarray(values))
    return float(v[max(1, math.ceil(q * len(v))) - 1])


@pytest.mark.parametrize("seed", [0, 1])
def test_exact_quantiles_match_sorting(spark, seed):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=5000)
    b = rng.integers(0, 3, size=5000).astype(float)  # heavy ties
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75])
    present_b = [y for _, y in rows if y is not None]
    for q in (0.25, 0.5, 0.75):
        assert got[("a", q)] == _lower_quantile(a, q)
        assert got[("b", q)] == _lower_quantile(present_b, q)


def test_exact_quantiles_of_awkward_values(spark):
    # Neighbouring doubles, both signs, both zeros, infinities and very small and large values.
    rng = np.random.default_rng(7)
    close = 1.0 + np.arange(500) * 2.0**-52
    a = np.concatenate([close, -close, rng.normal(size=900) * 10.0 ** rng.integers(-300, 300, 900), [0.0, -0.0, 5e-324, np.inf, -np.inf] * 20])
    df = spark.createDataFrame([(float(x),) for x in rng.permutation(a)] + [(None,)], "a double").repartition(5)
    qs = [0.0, 0.1, 1 / 3, 0.4, 0.5, 0.6, 0.9, 1.0]
    assert exact_quantiles(df, ["a"], qs) == {("a", q): _lower_quantile(a, q) for q in qs}


def test_exact_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, ["a"], [0.5]) == {("a", 0.5): None}


def test_current_labels_tie_rules(spark):
    rows = [  # made up for the test: two rows share the latest time, one label NULL
        (1, "2026-10-31 00:00:00", None, 1, 1),
        (1, "2026-10-31 00:00:00", 3, 2, 2),
        (1, "2026-09-30 00:00:00", 0, 0, 0),
        (2, "2026-08-31 00:00:00", 5, None, 7),
        (2, "2026-08-31 00:00:00", 5, None, 7),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, t string, cluster_cpx int, cluster_usage int, cluster_All int") \
        .selectExpr("user_id", "to_timestamp(t) AS labelled_at", "cluster_cpx", "cluster_usage", "cluster_All")
    got = {r["user_id"]: (r["cluster_cpx"], r["cluster_usage"], r["cluster_All"])
           for r in lab.current_labels(df).collect()}
    assert got == {1: (3, 2, 2), 2: (5, None, 7)}


def test_skew_safe_join_splits_hot_key(spark):
    big = spark.range(20000).selectExpr("CASE WHEN id % 3 = 0 THEN 42 ELSE id END AS user_id", "id AS v")
    small = spark.range(20000).selectExpr("id AS user_id", "id * 2 AS w")
    joined = lab.skew_safe_join(big, small, "user_id", "inner", share=0.1)
    assert joined.count() == big.join(small, "user_id").count()
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    anti = lab.skew_safe_join(big, small.where("user_id = 42"), "user_id", "left_anti", share=0.1)
    assert anti.count() == big.where("user_id <> 42").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
@pytest.mark.parametrize("keys", ["nullif(id % 9, 0)", "if(id % 50 = 0, null, id)", "if(id % 3 = 0, null, id)", "if(id % 3 = 0, 42, nullif(id, 1))", "id"])
def test_skew_safe_join_equals_a_plain_join_and_reads_its_rows_at_most_three_times(spark, keys, how):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(600).selectExpr(f"{keys} as user_id", "id as v")
    small = spark.range(0, 600, 2).selectExpr("id as user_id", "id * 2 as w").unionByName(spark.sql("select null as user_id, 0 as w"))
    found = lab.skew_safe_join(rows.mapInArrow(counted, "user_id long, v long"), small, "user_id", how, share=0.1)
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(small, "user_id", how).collect()))
    assert read.value <= 1800  # to count the keys, then frequent keys and the others


def test_skew_safe_join_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "user_id long, v long")
    assert lab.skew_safe_join(rows, spark.range(3).withColumnRenamed("id", "user_id"), "user_id", "left").count() == 0


def test_repeated_keys_are_not_multiplied(spark):
    rows = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 3.0), (None, 4.0)], "user_id bigint, x double")
    labels = spark.createDataFrame([(1, 5), (2, 6)], "user_id bigint, cluster_cpx int")
    out = lab.attach_labels(rows, labels).collect()
    assert sorted((r.user_id, r.x, r.cluster_cpx) for r in out) == [(1, 1.0, 5), (1, 2.0, 5), (2, 3.0, 6)]


def test_input_check_counts(spark):
    rows = [(1, 1.0), (1, 1.0), (1, float("nan")), (1, float("nan")), (2, None), (None, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "user_id bigint, x double")
    r = quality.input_check(df, required=["user_id", "x", "y"]).first()
    assert (r.rows, r.null_keys, r.distinct_keys, r.repeated_keys, r.repeated_rows) == (7, 2, 2, 1, 3)
    assert r.missing_columns == ["y"]


def test_sizes_and_cross_counts_sum_to_rows(spark, small_dir):
    rows = labelled.attach_labels(spark, small_dir)
    n = rows.count()
    sizes = labelled.cluster_sizes(spark, small_dir).collect()
    for d in ("cpx", "usage", "All"):
        assert sum(r["count"] for r in sizes if r["dimension"] == d) == n
    assert sum(r["count"] for r in labelled.cross_counts(spark, small_dir).collect()) == n


def test_profile_weighted_means_equal_global_mean(spark, small_dir):
    rows = labelled.attach_labels(spark, small_dir).where("cluster_usage IS NOT NULL")
    prof = labelled.usage_profile(spark, small_dir).collect()
    total = sum(r["count"] for r in prof)
    weighted = sum(r["avg_kuendigung3_12_3"] * r["count"] for r in prof) / total  # a flag is never NULL
    assert weighted == pytest.approx(rows.agg({"kuendigung3_12_3": "avg"}).first()[0])


def test_report_sink_one_csv_file_and_rewrite(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = labelled.report_roundtrip(spark, small_dir, folder).collect()
    second = labelled.report_roundtrip(spark, small_dir, folder).collect()
    assert len(glob.glob(os.path.join(folder, "*.csv"))) == 1
    assert sorted(first, key=str) == sorted(second, key=str)
    assert sum(r["count"] for r in second) == labelled.attach_labels(spark, small_dir).count()


def test_report_set_and_result_rewrite(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = labelled.report_set_roundtrip(spark, small_dir, folder).count()
    b = labelled.report_set_roundtrip(spark, small_dir, folder).count()
    assert a == b and sorted(os.listdir(folder)) == ["All", "cpx", "usage"]
    table = os.path.join(folder, "labelled")
    n1 = labelled.result_roundtrip(spark, small_dir, table).count()
    n2 = labelled.result_roundtrip(spark, small_dir, table).count()
    assert n1 == n2 == labelled.attach_labels(spark, small_dir).count()
    assert labelled.result_roundtrip(spark, small_dir, table).columns == [*spec.SELECTED_COLUMNS, *spec.LABELS]


def test_bad_format_and_mode_rejected():
    with pytest.raises(ValueError):
        sinks.check_format("xlsx")
    with pytest.raises(ValueError):
        sinks.check_mode("merge")


def test_profiles_cut_from_one_aggregate_equal_single_reports(spark):
    from compare import _norm
    from conftest import data_root
    from segmint.operators import reports
    rows = labelled.attach_labels(spark, os.path.join(data_root(), "odd"))
    per_segment = reports.segment_aggregates(rows)
    for dim in spec.CLUSTERED_DIMENSIONS:
        cut = reports.profile_from_segments(per_segment, dim)
        alone = reports.cluster_profile(rows, dim)
        assert cut.columns == alone.columns and cut.schema == alone.schema
        got = [tuple(_norm(v) for v in r) for r in cut.collect()]
        want = [tuple(_norm(v) for v in r) for r in alone.collect()]
        assert got == want


def test_report_set_aggregates_the_rows_once(spark, small_dir, tmp_path, monkeypatch, capsys):
    write = labelled.sinks.write_report_set

    def explained(found, folder):
        for report in found.values():
            report.explain()
        return write(found, folder)

    monkeypatch.setattr(labelled.sinks, "write_report_set", explained)
    assert labelled.report_set_roundtrip(spark, small_dir, str(tmp_path)).count() > 0
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == 3 and all("InMemoryTableScan" in plan for plan in plans)
