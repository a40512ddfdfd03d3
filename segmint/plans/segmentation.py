"""The monthly segmentation, end to end, and the jobs built from it.

`segment` prepares the KPI extract, writes the summary report, standardises the
features of each dimension, fits one k-means model per dimension (MLlib with a
seed, or reproducible Lloyd steps from given starts), labels every keyed row in
place, writes the labelled table and then the profile and cross-count reports
from the written table.

Plan shape, for large inputs:

* every task labels its prepared rows against the centres, so labelling needs no
  join and keeps repeated keys as they are;
* fits read a persisted copy of only the key and 12 features;
* the reports are aggregates over the written labelled table, so the k-means
  assignment is computed once and a lost executor recomputes from files, not
  from the fits; the profiles of all dimensions share one scan and aggregate;
* every output is written with overwrite, so a re-run after a stop leaves each
  output complete exactly once.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions.columns import ln1p, zero_if_missing
from segmint.functions.vectors import Labeller, add_labels
from segmint.operators import features as feat
from segmint.operators import kmeans as km
from segmint.operators import prepare as prep
from segmint.operators import reports
from segmint.operators import rules
from segmint.operators.labels import current_labels
from segmint.operators.renumber import kept_numbers, renumbered
from segmint.operators.separation import cluster_quality
from segmint.operators.updates import MERGED_SELECT, WINNERS_CTE, merge_updates
from segmint.plans.common import filled_logged_features, kpis
from segmint.plans.saved_model import model_folder, save_model
from segmint.plans.scoring import load_model, score
from segmint.session import result_dir
from segmint.sources import sinks
from segmint.sources.tables import read_table, scan_kpis

FITS = ("mllib", "given_starts")


@dataclass(frozen=True)
class SegmentationSettings:
    """Arguments of a segmentation run; checked before any job starts.

    `partitions` deals the fits' input anew, for extracts stored in few row groups.
    """

    fit: str = "mllib"
    report_format: str = "parquet"
    steps: int = 20
    seed: int = 1
    partitions: int | None = None
    k: tuple[tuple[str, int], ...] = tuple((d.name, d.k) for d in spec.CLUSTERED_DIMENSIONS)

    def check(self) -> None:
        if self.fit not in FITS:
            raise ValueError(f"unknown fit {self.fit!r}; choose one of {', '.join(FITS)}")
        sinks.check_format(self.report_format)
        if self.partitions is not None and self.partitions < 1:
            raise ValueError("partitions must be at least 1")
        if self.steps < 1:
            raise ValueError("steps must be at least 1")
        for name, k in self.k:
            spec.dimension(name)
            if k < 2:
                raise ValueError(f"k of {name!r} must be at least 2, got {k}")


def z_expressions(scaler: feat.Scaler, features: tuple[str, ...]) -> list[Column]:
    """Standardised features computed straight from prepared (un-logged) columns."""
    out = []
    for f in features:
        v = zero_if_missing(F.col(f) if f in spec.NOT_LOGGED else ln1p(f))
        sd = scaler.stddevs[f]
        out.append(F.lit(0.0) if not sd else (v - F.lit(scaler.means[f])) / F.lit(sd))
    return out


@contextmanager
def fitted_dimensions(filled: DataFrame, settings: SegmentationSettings,
                      key: str = spec.KEY, with_cost: bool = False) -> Iterator[tuple[DataFrame, feat.Scaler, dict[str, km.Model]]]:
    """Fit the scaler once over all features, then one k-means model per dimension.

    Gives the standardised rows too, which stay persisted within the context.
    """
    scaler = feat.fit_scaler(filled, spec.ALL_FEATURES)
    rows = feat.standardize_columns(filled, scaler)
    if settings.partitions:
        rows = rows.repartition(settings.partitions)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dims = [(spec.dimension(name), k) for name, k in settings.k]
        if settings.fit == "mllib":
            # One by one, so that MLlib keeps the vectors of one dimension at a time.
            models = km.fit_mllib_many(rows, [(d.name, d.features, k) for d, k in dims], settings.seed, concurrency=1, with_cost=with_cost)
        else:
            models = km.fit_given_starts(rows, [(d.name, d.features, k) for d, k in dims], settings.steps, key, with_cost)
        yield rows, scaler, {m.name: m for m in models}
    finally:
        rows.unpersist()


def fit_dimensions(filled: DataFrame, settings: SegmentationSettings,
                   key: str = spec.KEY) -> tuple[feat.Scaler, dict[str, km.Model]]:
    """The scaler and the model of each dimension, with the cost of each fit."""
    with fitted_dimensions(filled, settings, key, with_cost=True) as (_, scaler, models):
        return scaler, models


def label_in_place(rows: DataFrame, scaler: feat.Scaler, models: dict[str, km.Model]) -> DataFrame:
    """Append cluster_<dimension> to every row: the nearest centre of that dimension's model."""
    features = list(dict.fromkeys(f for m in models.values() for f in m.features))
    z_names = {f: f"__z_{i}" for i, f in enumerate(features)}
    with_z = rows.withColumns({z_names[f]: z for f, z in zip(features, z_expressions(scaler, tuple(features)))})
    labels = {spec.dimension(name).label: Labeller([z_names[f] for f in m.features], m.centres)
              for name, m in models.items()}
    return add_labels(with_z, labels, drop=list(z_names.values()))


def segment(kpi_rows: DataFrame, out_dir: str, settings: SegmentationSettings = SegmentationSettings(),
            key: str = spec.KEY, previous: DataFrame | None = None) -> DataFrame:
    """Run the segmentation and write its outputs under `out_dir`; return the labelled table.

    With `previous`, one row of earlier labels per key, the clusters of each dimension are numbered so
    that as many keys as possible keep their label, in all outputs.

    Outputs: summary/, model/ (scaler, centres and costs), labelled/ (Parquet), profile_cpx/,
    profile_usage/, profile_All/, cross_counts/ (reports in the chosen format).
    """
    settings.check()
    kpi_rows = scan_kpis(kpi_rows)
    fmt = settings.report_format
    state = prep.fit_imputer(kpi_rows)
    selected = prep.select_features(prep.prepare_kpis(kpi_rows, state))

    sinks.write_report(reports.summary_stats(selected), posixpath.join(out_dir, "summary"), fmt)

    scaler, models = fit_dimensions(filled_logged_features(selected, key), settings, key)
    keyed = selected.where(F.col(key).isNotNull())
    labels = {name: spec.dimension(name).label for name in models}
    labelled = label_in_place(keyed, scaler, models)
    numbers = None
    if previous is not None:
        fitted = label_in_place(keyed.select(key, *spec.ALL_FEATURES), scaler, models)
        numbers = kept_numbers(fitted, previous, {labels[name]: k for name, k in settings.k}, key)
        labelled = labelled.withColumns({c: renumbered(c, n) for c, n in numbers.items()})
    save_model(kpi_rows.sparkSession, model_folder(out_dir), scaler, models, numbers and {name: numbers[c] for name, c in labels.items()})
    labelled = labelled.select(*spec.SELECTED_COLUMNS, *labels.values())
    table = posixpath.join(out_dir, "labelled")
    sinks.write_table(labelled, table)
    written = labelled.sparkSession.read.parquet(table)

    # The profiles of all dimensions come from one scan of the labelled table.
    per_segment = reports.segment_aggregates(written, [spec.dimension(n) for n in models]).persist()
    try:
        for name in models:
            sinks.write_report(reports.profile_from_segments(per_segment, spec.dimension(name)),
                               posixpath.join(out_dir, f"profile_{name}"), fmt)
    finally:
        per_segment.unpersist()
    if {"cpx", "usage"} <= set(models):
        sinks.write_report(reports.cross_counts(written), posixpath.join(out_dir, "cross_counts"), fmt)
    return written


# ---------------------------------------------------------------- jobs


def segment_subscribers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        report_format: str = "parquet", partitions: int | None = None) -> DataFrame:
    """The monthly segmentation with MLlib k-means (seed 1): k = 10, 10 and 20."""
    out_dir = out_dir or result_dir(spark, data_dir, "segmentation", "mllib")
    settings = SegmentationSettings("mllib", report_format, partitions=partitions)
    settings.check()
    return segment(kpis(spark, data_dir), out_dir, settings)


def segment_subscribers_seeded(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               report_format: str = "parquet", partitions: int | None = None) -> DataFrame:
    """The monthly segmentation with reproducible k-means (given starts, 20 steps)."""
    out_dir = out_dir or result_dir(spark, data_dir, "segmentation", "given_starts")
    settings = SegmentationSettings("given_starts", report_format, partitions=partitions)
    settings.check()
    return segment(kpis(spark, data_dir), out_dir, settings)


def usage_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which usage segments exist, how large each is and what each looks like.

    MLlib k-means (k = 10, seed 1) on the standardised usage features of the
    keyed rows, then the usage profile of the clusters.
    """
    rows = kpis(spark, data_dir)
    selected = prep.select_features(prep.prepare_kpis(rows))
    settings = SegmentationSettings("mllib", k=(("usage", spec.USAGE.k),))
    scaler, models = fit_dimensions(filled_logged_features(selected), settings)
    labelled = label_in_place(selected.where(F.col(spec.KEY).isNotNull()), scaler, models)
    return reports.cluster_profile(labelled, spec.USAGE)


def merge_kpi_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the update feed into the extract; the current snapshot is written as a table."""
    out_dir = out_dir or result_dir(spark, data_dir, "snapshot", "batch")
    extract = read_table(spark, data_dir, "subscriber_kpis")
    merged = merge_updates(extract, read_table(spark, data_dir, "kpi_updates"))
    sinks.write_table(merged, out_dir)
    return spark.read.parquet(out_dir)


def segment_current_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the update feed to the extract, then run the reproducible segmentation on it."""
    out_dir = out_dir or result_dir(spark, data_dir, "segmentation", "current_snapshot")
    snapshot = merge_kpi_updates(spark, data_dir, posixpath.join(out_dir, "snapshot"))
    return segment(snapshot.drop("update_id"), posixpath.join(out_dir, "segmentation"),
                   SegmentationSettings("given_starts"))


def train_and_score_next_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit this month's segments, save the model and give next month's subscribers the same segments.

    Next month's extract is this month's with the update feed applied. It is prepared with its own
    imputation means; scaling and centres come from the saved tables.
    """
    out_dir = out_dir or result_dir(spark, data_dir, "segmentation", "handover")
    rows = filled_logged_features(prep.select_features(prep.prepare_kpis(kpis(spark, data_dir))))
    saved = save_model(spark, model_folder(out_dir), *fit_dimensions(rows, SegmentationSettings("given_starts")))
    model = load_model(spark.read.parquet(saved["feature_scaling"]), spark.read.parquet(saved["segment_centres"]))
    next_month = merge_kpi_updates(spark, data_dir, posixpath.join(out_dir, "next_month")).drop("update_id")
    return score(prep.prepare_kpis(next_month), model)


def segment_quality(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Size, cost and separation of every segment of the reproducible segmentation."""
    rows = filled_logged_features(prep.select_features(prep.prepare_kpis(kpis(spark, data_dir))))
    with fitted_dimensions(rows, SegmentationSettings("given_starts", partitions=partitions)) as (standard, _, models):
        return cluster_quality(standard, list(models.values()))


def refit_stable_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """The reproducible segmentation under last month's segment numbers: every row's key and labels.

    Model, reports and labelled table are written under these numbers too.
    """
    out_dir = out_dir or result_dir(spark, data_dir, "segmentation", "stable")
    previous = current_labels(read_table(spark, data_dir, "segment_labels"))
    labelled = segment(kpis(spark, data_dir), out_dir, SegmentationSettings("given_starts", partitions=partitions), previous=previous)
    return labelled.select(spec.KEY, *spec.LABELS)


def segment_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None, most: int = 40, partitions: int | None = None) -> DataFrame:
    """The segments of the reproducible segmentation as at most `most` threshold rules per dimension.

    Limits apply to the prepared values before the log; a missing value counts as 0, as it does in the
    model.
    """
    out_dir = out_dir or result_dir(spark, data_dir, "segment_rules")
    selected = prep.select_features(prep.prepare_kpis(kpis(spark, data_dir)))
    scaler, models = fit_dimensions(filled_logged_features(selected), SegmentationSettings("given_starts", partitions=partitions))
    values = selected.where(F.col(spec.KEY).isNotNull()).select(*[zero_if_missing(c).alias(c) for c in spec.ALL_FEATURES])
    table = posixpath.join(out_dir, "labelled")
    sinks.write_table(label_in_place(values, scaler, models), table)
    rows = spark.read.parquet(table)
    trees = {}
    for name, m in models.items():
        d = spec.dimension(name)
        tree = rules.grow_tree(rows, d.label, m.k, d.features, posixpath.join(out_dir, f"tree_{name}"))
        trees[name] = d.label, rules.cut_back(tree, most)
    return rules.describe_rules(rows, trees)


# ---------------------------------------------------------------- reference SQL

MERGE_KPI_UPDATES_SQL = "WITH" + WINNERS_CTE + MERGED_SELECT


def seeded_segmentation_sql(source: str = "subscriber_kpis", preamble: str = "") -> str:
    """The labelled table of the reproducible segmentation over `source`, as one query."""
    from segmint.plans.clustering import GIVEN_START_STEPS, lloyd_ctes, nearest_label_sql
    from segmint.plans.features import _logged_filled
    from segmint.plans.preparation import prepared_cte
    cols = ", ".join(spec.SELECTED_COLUMNS)
    logged = ", ".join(f"{_logged_filled(f)} AS l_{f}" for f in spec.ALL_FEATURES)
    zs = ", ".join(f"CASE WHEN coalesce(stddev_samp(l_{f}) OVER (), 0) = 0 THEN 0.0 "
                   f"ELSE (l_{f} - avg(l_{f}) OVER ()) / stddev_samp(l_{f}) OVER () END AS z_{f}"
                   for f in spec.ALL_FEATURES)
    parts = [prepared_cte(source, means_source=source),
             f"\nlogged AS (SELECT {cols}, {logged} FROM prepared WHERE user_id IS NOT NULL)",
             f"\nzf AS MATERIALIZED (SELECT {cols}, {zs} FROM logged)"]
    labels = []
    for d in spec.CLUSTERED_DIMENSIONS:
        zcols = [f"z_{f}" for f in d.features]
        ctes, centres = lloyd_ctes("zf", "user_id", zcols, d.k, GIVEN_START_STEPS, f"g_{d.name}")
        parts.append("\n" + ctes)
        labels.append(f"{nearest_label_sql(zcols, centres)} AS {d.label}")
    return ("WITH " + preamble + ",".join(parts) +
            f"\nSELECT {', '.join('t.' + c for c in spec.SELECTED_COLUMNS)}, {', '.join(labels)} FROM zf t")


SEGMENT_SUBSCRIBERS_SEEDED_SQL = seeded_segmentation_sql()

SEGMENT_CURRENT_SNAPSHOT_SQL = seeded_segmentation_sql(
    "snapshot", WINNERS_CTE.strip() + ",\nsnapshot AS MATERIALIZED (" + MERGED_SELECT + "),")
