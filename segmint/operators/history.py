"""Each row together with the one before it in its key's history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.functions.columns import utc_day


def with_previous(rows: DataFrame, key: str, order: Sequence[str], value: Column, out: str = "previous") -> DataFrame:
    """Append `value`, a struct, of the previous row of the same key, or NULL for its first row.

    `order` starts with a timestamp. A key's rows are ordered day by day, and then the
    first and last rows of its days among themselves, so no task sorts the whole history of a key with very many rows.
    """
    day = Window.partitionBy(key, "_day").orderBy(*order)
    marked = (rows.withColumn("_value", value).withColumn("_day", utc_day(order[0]))
              .withColumns({"_before": F.lag("_value").over(day), "_last": F.lead("_value").over(day).isNull()}))
    edge = F.col("_before").isNull() | F.col("_last")
    edges = Window.partitionBy(key, "_group").orderBy(*order)
    linked = (marked.withColumn("_group", F.when(~edge, F.col("_day")))
              .withColumn(out, F.coalesce("_before", F.when(edge, F.lag("_value").over(edges)))))
    return linked.drop("_value", "_day", "_before", "_last", "_group")
