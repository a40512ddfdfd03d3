"""Hand-sized inputs for the preparation steps, with their expected values worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators import prepare as prep
from segmint.sources.tables import MissingColumnsError, scan_kpis

SCHEMA = ", ".join(
    [f"{spec.KEY} bigint"] + [f"{c} double" for c in spec.CEX_RATES] + [f"{spec.THROUGHPUT} double"]
    + [f"{c} bigint" for c in spec.USAGE_TOTALS]
    + ["clv_agg int", "magenta1 int", "streaming_streamon int", "kuendigung3_12 int", "morpu_avg double", "clv123 int"])


def _row(uid, calls, recs, lte, vol, thp, cex, clv, kuend):
    return (uid, *([cex] * 9), thp, calls, recs, lte, vol, clv, 1, 0, kuend, 10.0, 0)


@pytest.fixture(scope="module")
def five(spark):
    rows = [
        _row(1, 10, 30, 15, 3221225472, 10.0, 0.5, -1, 3),
        _row(2, 0, 0, 0, 0, 20.0, 0.0, 2, 13),
        _row(3, None, None, None, None, None, None, None, None),
        _row(4, 5, 0, 0, 1073741824, None, 0.25, 0, 0),
        _row(5, 4, 8, 8, 2147483648, 3.0, -0.5, 3, 12),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_means_and_integer_fills_truncate(five):
    state = prep.fit_imputer(five)
    assert state.means == pytest.approx({"avg_thp_dl_mbps": 11.0, "data_volume_sum": 1610612736.0,
                                         "calls_sum": 4.75, "data_records_sum": 9.5, "LTE_data_records_sum": 5.75})
    assert state.fills["calls_sum"] == 4 and state.fills["data_records_sum"] == 9
    assert state.fills["LTE_data_records_sum"] == 5 and state.fills["data_volume_sum"] == 1610612736


def test_prepared_values(five):
    got = {r[spec.KEY]: r for r in prep.prepare_kpis(five).collect()}
    expected = {  # volume GiB, calls share, per-record MiB, lte share, rate x100, clv, flag 3, flag 13
        1: (3.0, 0.25, 102.4, 0.5, 50.0, 1, 1, 0),
        2: (0.0, 0.0, 0.0, 0.0, 0.0, 2, 0, 1),
        3: (1.5, 4 / 13, 170.666667, 5 / 9, 0.0, None, 0, 0),
        4: (1.0, 1.0, 0.0, 0.0, 25.0, 0, 0, 0),
        5: (2.0, 1 / 3, 256.0, 1.0, -50.0, 3, 0, 0),
    }
    for uid, (vol, share, per_rec, lte, rate, clv, f3, f13) in expected.items():
        r = got[uid]
        assert r["data_volume_sum"] == pytest.approx(vol)
        assert r["calls_data_ratio"] == pytest.approx(share)
        assert r["data_sessions"] == pytest.approx(per_rec, rel=1e-6)
        assert r["lte_ratio"] == pytest.approx(lte)
        assert r["cex_tel_per_call_avg"] == pytest.approx(rate)
        assert r["clv_agg"] == clv
        assert (r["kuendigung3_12_3"], r["kuendigung3_12_13"]) == (f3, f13)
    assert got[3]["avg_thp_dl_mbps"] == pytest.approx(11.0)
    assert got[3]["calls_sum"] == 4


def test_log_is_null_at_or_below_minus_one(five):
    logged = {r[spec.KEY]: r for r in
              prep.log_transform(prep.select_features(prep.prepare_kpis(five))).collect()}
    assert logged[1]["cex_tel_per_call_avg"] == pytest.approx(math.log(51.0))
    assert logged[4]["cex_tel_per_call_avg"] == pytest.approx(3.258097, rel=1e-6)
    assert logged[5]["cex_tel_per_call_avg"] is None
    assert logged[1]["lte_ratio"] == pytest.approx(0.5)  # exempt from the log


def test_nan_counts_as_missing_in_mean(spark):
    # NULL and NaN are both missing; the mean of the present values fills them.
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 1.0)], "user_id bigint, avg_thp_dl_mbps double")
    state = prep.fit_imputer(df, ["avg_thp_dl_mbps"])
    filled = [r[1] for r in prep.impute(df, state).orderBy("user_id").collect()]
    assert filled == [1.0, 1.0, 1.0]


def test_all_missing_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "user_id bigint, calls_sum bigint")
    with pytest.raises(ValueError, match="calls_sum"):
        prep.fit_imputer(df, ["calls_sum"])


def test_missing_required_column_fails_before_any_job(spark):
    df = spark.createDataFrame([(1, 2.0)], "user_id bigint, cex_tel_per_call_avg double")
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    with pytest.raises(MissingColumnsError, match="calls_sum"):
        scan_kpis(df)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup() == jobs_before


def test_ratios_never_throw_on_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0, 0)], "calls_sum bigint, data_records_sum bigint, LTE_data_records_sum bigint")
    out = prep.ratio_part(prep.ratio_share(df)).select("calls_data_ratio", "lte_ratio").first()
    assert tuple(out) == (0.0, 0.0)


def test_recode_keeps_null(spark):
    df = spark.createDataFrame([(-1,), (None,), (4,)], "clv_agg int")
    assert [r[0] for r in prep.recode_sentinel(df).collect()] == [1, None, 4]


def test_preparation_plan_is_one_projection_without_python(five):
    plan = prep.prepare_kpis(five, prep.fit_imputer(five))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_flags_filter(five):
    flagged = prep.indicator_flags(five).where(F.col("kuendigung3_12_3") + F.col("kuendigung3_12_13") > 1)
    assert flagged.count() == 0
