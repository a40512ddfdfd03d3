"""Reports over prepared or labelled rows: summary statistics, segment sizes, profiles, cross counts.

Every report is one partial + final aggregate planned by Spark, so the rows are
combined map-side and the shuffle carries at most one row per group and task.
Reports have at most k rows (or the product of the k values for cross counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions.columns import is_floating, present
from segmint.operators.quantiles import exact_quantiles

STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
QUARTILES = (0.25, 0.5, 0.75)


def _present(df: DataFrame, c: str):
    return present(c, df.schema[c].dataType)


def _stack_statistics(row_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of `<stat>__<col>` values into 8 rows (summary, columns...)."""
    rows = [F.struct(F.lit(stat).alias("summary"),
                     *[F.col(f"{stat}__{c}").cast("double").alias(c) for c in columns])
            for stat in STATISTICS]
    return row_df.select(F.inline(F.array(*rows)))


def _moment_aggs(df: DataFrame, columns: Sequence[str]):
    aggs = []
    for c in columns:
        v = _present(df, c)
        aggs += [F.count(v).alias(f"count__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"stddev__{c}"), F.min(v).alias(f"min__{c}"),
                 F.max(v).alias(f"max__{c}")]
    return aggs


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """count, mean, stddev, min, approximate quartiles and max of every column, as doubles.

    NULL and NaN are missing. Quartiles come from `percentile_approx`, whose rank
    error is at most n / accuracy. All statistics are computed in one pass.
    """
    columns = list(columns or df.columns)
    aggs = _moment_aggs(df, columns)
    for c in columns:
        qs = F.percentile_approx(_present(df, c).cast("double"), list(QUARTILES), accuracy)
        aggs.append(qs.alias(f"q__{c}"))
    one = df.agg(*aggs)
    one = one.select("*", *[F.col(f"q__{c}").getItem(i).alias(f"{name}__{c}")
                            for c in columns for i, name in enumerate(("25%", "50%", "75%"))])
    return _stack_statistics(one, columns)


def summary_stats_exact(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """As `summary_stats`, with exact quartiles: the smallest v with at least q n values <= v.

    The rows are read several times, so the caller persists what is expensive to read or recompute.
    """
    columns = list(columns or df.columns)
    values = df.select(*[_present(df, c).cast("double").alias(c) for c in columns])
    moments = values.agg(*_moment_aggs(values, columns)).first().asDict()
    quartiles = exact_quantiles(values, columns, QUARTILES,
                                known={c: tuple(moments[f"{s}__{c}"] for s in ("count", "min", "max")) for c in columns})
    spark = df.sparkSession
    one = spark.range(1).select(
        *[F.lit(v).cast("double").alias(k) for k, v in moments.items()],
        *[F.lit(quartiles[(c, q)]).cast("double").alias(f"{name}__{c}")
          for c in columns for q, name in zip(QUARTILES, ("25%", "50%", "75%"))])
    return _stack_statistics(one, columns)


# ------------------------------------------------------------ labelled reports


def cluster_sizes(labelled: DataFrame, dimensions: Sequence[spec.Dimension] = spec.CLUSTERED_DIMENSIONS) -> DataFrame:
    """(dimension, cluster, count) for every label value of every dimension, NULL included.

    One scan: each row contributes one (dimension, label) pair per dimension, and
    the pairs are counted with map-side combine.
    """
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.label).alias("cluster"))
                      for d in dimensions])
    order = F.array_position(F.array(*[F.lit(d.name) for d in dimensions]), F.col("dimension"))
    return (labelled.select(F.inline(pairs))
            .groupBy("dimension", "cluster").count()
            .orderBy(order, F.col("cluster").asc_nulls_first())
            )


def cross_counts(labelled: DataFrame, labels: Sequence[str] = ("cluster_cpx", "cluster_usage")) -> DataFrame:
    """Rows per observed combination of labels (NULL is a value of its own); no order."""
    return labelled.groupBy(*labels).count()


def _profile_aggs(df: DataFrame, columns: Sequence[str]):
    return [F.avg(_present(df, c)).alias(f"avg_{c}") for c in columns]


def cluster_profile(labelled: DataFrame, dim: spec.Dimension) -> DataFrame:
    """Per label value (NULL labels left out): the mean of each profile column and the size.

    The means ignore NULL and NaN, so the mean of a 0/1 flag is a rate. Means and
    sizes come from one aggregate instead of a join of two.
    """
    return (labelled.where(F.col(dim.label).isNotNull())
            .groupBy(dim.label)
            .agg(*_profile_aggs(labelled, dim.profile), F.count(F.lit(1)).alias("count"))
            .orderBy(dim.label))


def segment_aggregates(labelled: DataFrame,
                       dimensions: Sequence[spec.Dimension] = spec.CLUSTERED_DIMENSIONS) -> DataFrame:
    """(dimension, cluster, avg_<column>..., count) for every labelled segment of every dimension.

    One scan: every row is counted once per dimension under its label (NULL
    labels left out), with the union of the profile columns, and one aggregate
    gives every segment's means. At most the sum of the k values in rows.
    """
    measures = list(dict.fromkeys(c for d in dimensions for c in d.profile))
    keyed = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.label).alias("cluster"))
                      for d in dimensions])
    return (labelled.select(F.inline(keyed), *[_present(labelled, c).alias(c) for c in measures])
            .where(F.col("cluster").isNotNull())
            .groupBy("dimension", "cluster")
            .agg(*[F.avg(c).alias(f"avg_{c}") for c in measures], F.count(F.lit(1)).alias("count")))


def profile_from_segments(per_segment: DataFrame, dim: spec.Dimension) -> DataFrame:
    """The `cluster_profile` report of one dimension, cut from `segment_aggregates`."""
    return (per_segment.where(F.col("dimension") == dim.name)
            .select(F.col("cluster").alias(dim.label), *[f"avg_{c}" for c in dim.profile], "count")
            .orderBy(dim.label))


def long_profiles(labelled: DataFrame, dimensions: Sequence[spec.Dimension] = spec.CLUSTERED_DIMENSIONS) -> DataFrame:
    """All profiles in one long table: (dimension, cluster, measure, value, count).

    One scan and one aggregate (`segment_aggregates`); each dimension then keeps
    only its own measures.
    """
    entries = []
    for d in dimensions:
        for c in d.profile:
            entries.append(F.when(F.col("dimension") == d.name,
                                  F.struct(F.lit(c).alias("measure"), F.col(f"avg_{c}").cast("double").alias("value"))))
    return (segment_aggregates(labelled, dimensions)
            .select("dimension", "cluster", "count", F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .select("dimension", "cluster", F.col("e.measure").alias("measure"),
                    F.col("e.value").alias("value"), "count"))


def profiles_to_long(reports: Sequence[tuple[spec.Dimension, DataFrame]]) -> DataFrame:
    """Unpivot wide profile reports (label, avg_<c>..., count) into the long form."""
    parts = []
    for dim, report in reports:
        measures = [c for c in report.columns if c.startswith("avg_")]
        parts.append(report.select(
            F.lit(dim.name).alias("dimension"), F.col(dim.label).cast("int").alias("cluster"),
            F.col("count").cast("long").alias("count"),
            F.inline(F.array(*[F.struct(F.lit(c[4:]).alias("measure"), F.col(c).cast("double").alias("value"))
                               for c in measures]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimension", "cluster", "measure", "value", "count")


def profile_drift(rows: DataFrame, earlier: Sequence[str], current: Sequence[str],
                  dimensions: Sequence[spec.Dimension] = spec.CLUSTERED_DIMENSIONS) -> DataFrame:
    """How each segment's profile moved between two labellings of the same rows.

    `earlier` and `current` name one label column per dimension. Output, per
    (dimension, cluster, measure) seen under either labelling: the mean of the
    measure and the segment size under each, and the change of the mean.
    A segment missing from one labelling has size 0 and NULL mean there.

    One scan: every row is counted once per dimension and labelling, and one
    aggregate per (dimension, cluster) with conditional means gives both
    profiles, so no join of the two reports is needed.
    """
    measures = list(dict.fromkeys(c for d in dimensions for c in d.profile))
    keyed = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.lit(run).alias("run"), F.col(col).alias("cluster"))
                      for d, e, c in zip(dimensions, earlier, current)
                      for run, col in (("earlier", e), ("current", c))])
    is_earlier = F.col("run") == "earlier"
    per_segment = (rows.select(F.inline(keyed), *[_present(rows, c).cast("double").alias(c) for c in measures])
                   .where(F.col("cluster").isNotNull())
                   .groupBy("dimension", "cluster")
                   .agg(*[F.avg(F.when(is_earlier, F.col(c))).alias(f"e__{c}") for c in measures],
                        *[F.avg(F.when(~is_earlier, F.col(c))).alias(f"c__{c}") for c in measures],
                        F.count(F.when(is_earlier, 1)).alias("earlier_count"),
                        F.count(F.when(~is_earlier, 1)).alias("current_count")))
    entries = [F.when(F.col("dimension") == d.name,
                      F.struct(F.lit(c).alias("measure"), F.col(f"e__{c}").alias("earlier_value"),
                               F.col(f"c__{c}").alias("current_value")))
               for d in dimensions for c in d.profile]
    return (per_segment
            .select("dimension", "cluster", "earlier_count", "current_count", F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e").isNotNull())
            .select("dimension", "cluster", F.col("e.measure").alias("measure"),
                    F.col("e.earlier_value").alias("earlier_value"), F.col("e.current_value").alias("current_value"),
                    (F.col("e.current_value") - F.col("e.earlier_value")).alias("change"),
                    "earlier_count", "current_count"))
