"""How far the distributions of two samples lie apart, feature by feature.

The distance is the largest gap between the shares of rows with a value of at most x, over all x
(Kolmogorov-Smirnov). Rows are counted by value first and then sorted across the cluster. Each task keeps running
totals of its own stretch of values and reports only their extremes and its totals; those of
earlier stretches are added at the end, so that no task sees a whole column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distribution_gaps(sample: DataFrame, others: DataFrame, group: str, features: Sequence[str]) -> DataFrame:
    """(group, feature, rows, distance) for each group of `others` and feature, against all rows of `sample`.

    Feature values must not be NULL. There should be few groups, such as months: each adds a column to the counts.
    """
    groups = others.groupBy(group).count().orderBy(group).collect()
    whole = sample.count()
    schema = f"{group} {others.schema[group].dataType.simpleString()}, feature string, rows long, distance double"
    if not groups or not whole:
        return sample.sparkSession.createDataFrame([], schema)
    sizes = np.array([r["count"] for r in groups])
    number = F.coalesce(*[F.when(F.col(group) == F.lit(r[group]), i + 1) for i, r in enumerate(groups)])

    def values(rows: DataFrame, which) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
        return rows.select(which.alias("which"), F.inline(cells))

    names = [f"n{i}" for i in range(len(groups) + 1)]
    counted = (values(sample, F.lit(0)).unionByName(values(others, number)).groupBy("feature", "value")
               .agg(*[F.count_if(F.col("which") == i).alias(n) for i, n in enumerate(names)]))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # feature, first value, counts so far, lowest and highest gap
        done = []
        for batch in batches:
            for feature, part in batch.groupby("feature", sort=True):
                if held is None or held[0] != feature:
                    done += [held] if held else []
                    held = (feature, part["value"].iloc[0], np.zeros(len(names), np.int64), np.zeros(len(groups)), np.zeros(len(groups)))
                counts = held[2] + np.cumsum(part[names].to_numpy(), axis=0)
                gaps = counts[:, :1] / whole - counts[:, 1:] / sizes
                held = (*held[:2], counts[-1], np.minimum(held[3], gaps.min(axis=0)), np.maximum(held[4], gaps.max(axis=0)))
        for feature, first, counts, low, high in done + ([held] if held else []):
            yield pd.DataFrame({"feature": feature, "first": first, "which": np.arange(len(groups)), "low": low, "high": high,
                                "sample_rows": counts[0], "group_rows": counts[1:]})

    stretches = (counted.repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
                 .mapInPandas(walk, "feature int, first double, which int, low double, high double, sample_rows long, group_rows long"))
    earlier = Window.partitionBy("feature", "which").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    size = F.element_at(F.array(*[F.lit(int(n)) for n in sizes]), F.col("which") + 1)
    before = F.coalesce(F.sum("sample_rows").over(earlier) / whole - F.sum("group_rows").over(earlier) / size, F.lit(0.0))
    gap = F.greatest(F.abs(before + F.col("low")), F.abs(before + F.col("high")))
    named = F.element_at(F.array(*[F.lit(r[group]) for r in groups]), F.col("which") + 1)
    return (stretches.select("feature", "which", size.cast("long").alias("rows"), gap.alias("gap")).groupBy("feature", "which", "rows")
            .agg(F.max("gap").alias("distance"))
            .select(named.alias(group), F.element_at(F.array(*[F.lit(f) for f in features]), F.col("feature") + 1).alias("feature"), "rows", "distance"))
