"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Every round takes the smallest label of a node's neighbours, then the label of
    that label, so long chains shrink quickly. Rounds end when no label changes.
    """
    # Written first: computed once for each direction, links could differ between the two.
    links = stored(links.select("a", "b"), "found-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a != b").distinct(), "links")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        around = (edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearest = labels.join(around, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = stored(nearest.join(jump, "component", "left").select("node", "before", F.least("component", "next").alias("component")), "labels")
        if new.where("component != before").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
