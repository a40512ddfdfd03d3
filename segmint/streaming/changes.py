"""Segment changes of subscribers, followed along the KPI update feed.

Every micro-batch adds its scored messages to a history and writes what it changes about reported moves: a message is
compared with the one measured before it, so a late message settles its own row and that of the one after it. Both
tables have a folder for each micro-batch, which a restart rewrites. The latest word on a
message and dimension counts, so neither the order of arrival nor the split of the feed matters.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators.history import with_previous
from segmint.operators.labels import skew_safe_join
from segmint.session import result_dir
from segmint.streaming.updates import PLAN_VERSION, scored_updates, update_stream

ORDER = ("measured_at", "arrived_at", "update_id")


def batch_changes(history: DataFrame, batch_id: int, key: str = spec.KEY) -> DataFrame:
    """What the messages of one micro-batch settle: a row for each dimension of a new message and of the one after it.

    `history` holds the messages of all micro-batches so far, with their `batch`. Where `previous_cluster` equals
    `cluster`, the message is no change, or no longer one.
    """
    touched = history.where(F.col("batch") == batch_id).select(key).distinct()
    rows = skew_safe_join(history.where(F.col("batch") <= batch_id), touched, key, "left_semi")
    ordered = with_previous(rows, key, ORDER, F.struct("batch", *spec.LABELS))
    settled = ordered.where((F.col("batch") == batch_id) | (F.col("previous.batch") == batch_id)).where("previous is not null")
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(f"previous.{d.label}").alias("previous_cluster"), F.col(d.label).alias("cluster"))
                      for d in spec.CLUSTERED_DIMENSIONS])
    return settled.select("update_id", key, "measured_at", F.inline(pairs))


def current_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The changes that stand after all micro-batches so far."""
    columns = ["measured_at", "previous_cluster", "cluster"]
    latest = F.max(F.struct("batch", spec.KEY, *columns)).alias("latest")
    return (spark.read.parquet(posixpath.join(folder, "changes")).groupBy("update_id", "dimension").agg(latest)
            .where("latest.previous_cluster != latest.cluster")
            .select("update_id", f"latest.{spec.KEY}", "latest.measured_at", "dimension", "latest.previous_cluster", "latest.cluster"))


def stream_segment_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every move of a subscriber to another segment of the saved model, from one message to the next."""
    folder = out_dir or result_dir(spark, data_dir, "streams", f"changes-v{PLAN_VERSION}")
    messages, changes = posixpath.join(folder, "messages"), posixpath.join(folder, "changes")

    def follow(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(messages, f"batch={batch_id}"))
        history = spark.read.schema(f"{batch_schema}, batch long").parquet(messages)
        batch_changes(history, batch_id).write.mode("overwrite").parquet(posixpath.join(changes, f"batch={batch_id}"))

    scored = scored_updates(spark, data_dir, update_stream(spark, data_dir), ORDER[::-1])
    batch_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.schema.fields)
    query = (scored.writeStream.foreachBatch(follow).option("checkpointLocation", posixpath.join(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_changes(spark, folder)


# ---------------------------------------------------------------- reference SQL


def _changes_sql() -> str:
    from segmint.plans.scoring import score_sql
    distinct = "(SELECT DISTINCT ON (update_id) * FROM kpi_updates WHERE user_id IS NOT NULL ORDER BY update_id)"
    parts = " UNION ALL ".join(
        f"SELECT update_id, user_id, measured_at, '{d.name}' AS dimension, lag({d.label}) OVER w AS previous_cluster, {d.label} AS cluster "
        f"FROM scored WINDOW w AS (PARTITION BY user_id ORDER BY measured_at, arrived_at, update_id)" for d in spec.CLUSTERED_DIMENSIONS)
    return f"WITH scored AS MATERIALIZED ({score_sql(distinct, ORDER)})\nSELECT * FROM ({parts}) WHERE previous_cluster != cluster"


STREAM_SEGMENT_CHANGES_SQL = _changes_sql()
