"""Structured Streaming over the KPI update feed: scoring, running segment counts, snapshot upserts.

The feed is read with `readStream` from its Parquet folder or file. Each query
keeps its progress in a checkpoint under the shared folder, so a restart after a
stop resumes where it left off:

* scoring appends to a Parquet file sink, which commits each micro-batch
  exactly once; redelivered messages are dropped by update_id with a watermark
  on arrival time, which bounds the de-duplication state;
* running counts are a streaming aggregation in complete mode (its state is a
  few rows per day, dimension and segment), written by `foreachBatch` with
  overwrite, so a replayed batch rewrites the same table;
* snapshot upserts write each micro-batch's winning updates as a delta and merge
  the deltas into the base table from time to time, so a micro-batch costs its own
  size; replaying a batch rewrites its delta, so no update is lost or applied twice.

All static inputs (imputation means of the extract, the saved model) are fitted
once before the stream starts and enter the plan as literals.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from segmint import spec
from segmint.functions.columns import utc_day
from segmint.operators import prepare as prep
from segmint.operators.updates import ORDER_COLUMNS, merge_into_snapshot, winning_updates
from segmint.plans.scoring import read_model, score
from segmint.session import result_dir
from segmint.sources.tables import read_table, table_path

# Part of every default stream folder: a change to a query's plan takes a new
# number, so a restart never resumes from a checkpoint of a different plan.
PLAN_VERSION = 4
# A waiting feed is read in at most this many micro-batches, however many files it has.
BACKLOG_BATCHES = 4
# Micro-batches between two merges of the snapshot's base table.
MERGE_EVERY = 20


def _stream_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return result_dir(spark, data_dir, "streams", f"{name}-v{PLAN_VERSION}")


def exact_glob(path: str) -> str:
    """A glob that matches exactly `path`, file or folder.

    The file stream source treats a plain path as a folder; a glob lets it
    watch a single Parquet file as well as a folder of part files.
    """
    head, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(head, f"[{name[0]}]{name[1:]}")


def update_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The update feed as a stream, in arrival (file) order.

    Each micro-batch has a cost of its own and may read what earlier ones kept, so its number of
    files grows with the feed unless `files_per_trigger` is given.
    """
    path = table_path(data_dir, "kpi_updates")
    feed = spark.read.parquet(path)
    files = files_per_trigger or max(1, -(-len(feed.inputFiles()) // BACKLOG_BATCHES))
    return (spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", files)
            .parquet(exact_glob(path)))


def scored_updates(spark: SparkSession, data_dir: str, updates: DataFrame, carry: Sequence[str] = ("update_id", "measured_at")) -> DataFrame:
    """Distinct keyed messages, prepared with the extract's means and labelled by the saved model.

    A message counts however late it arrives, so the ids of all messages are kept as
    state; for long feeds use the RocksDB state store. Messages are labelled where they are
    read, so only `carry`, the key and the labels go through the shuffle that finds redelivered ones.
    """
    state = prep.fit_imputer(read_table(spark, data_dir, "subscriber_kpis").select(*spec.REQUIRED_COLUMNS))
    model = read_model(spark, data_dir)
    keyed = updates.where(F.col(spec.KEY).isNotNull())
    return score(prep.prepare_kpis(keyed, state, carry), model, keep=[carry[0], spec.KEY, *carry[1:]]).dropDuplicates(["update_id"])


def stream_score_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the feed as a stream into an append-only Parquet table; return the table."""
    out_dir = out_dir or _stream_dir(spark, "scored", data_dir)
    sink, checkpoint = posixpath.join(out_dir, "table"), posixpath.join(out_dir, "checkpoint")
    scored = scored_updates(spark, data_dir, update_stream(spark, data_dir))
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return spark.read.parquet(sink)


def segment_counts(scored: DataFrame) -> DataFrame:
    """(day, dimension, cluster, updates) over scored messages."""
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.label).alias("cluster"))
                      for d in spec.CLUSTERED_DIMENSIONS])
    return (scored.select(utc_day("measured_at").alias("day"), F.inline(pairs))
            .groupBy("day", "dimension", "cluster").agg(F.count(F.lit(1)).alias("updates")))


def stream_segment_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of scored messages per measurement day, dimension and segment."""
    out_dir = out_dir or _stream_dir(spark, "counts", data_dir)
    table, checkpoint = posixpath.join(out_dir, "table"), posixpath.join(out_dir, "checkpoint")
    counts = segment_counts(scored_updates(spark, data_dir, update_stream(spark, data_dir)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table)


# ---------------------------------------------------------------- snapshot upserts


def _base(spark: SparkSession, root: str) -> tuple[int, int] | None:
    """The last micro-batch that the base table holds, and the table's slot; NULL before the first write."""
    try:
        row = spark.read.parquet(posixpath.join(root, "bases")).agg(F.max(F.struct("batch", "slot")).alias("last")).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return None if row["last"] is None else (row["last"]["batch"], row["last"]["slot"])


def _write_base(table: DataFrame, root: str, batch_id: int, slot: int) -> None:
    """Write the slot that is not in use; readers move over once a row about it is added."""
    table.write.mode("overwrite").parquet(posixpath.join(root, f"base{slot}"))
    table.sparkSession.createDataFrame([(batch_id, slot)], "batch long, slot int").write.mode("append").parquet(posixpath.join(root, "bases"))


def _write_delta(batch: DataFrame, root: str, batch_id: int, merge_every: int) -> None:
    """Keep the winning updates of a micro-batch; a slot is free again once the base holds what it had."""
    delta = winning_updates(batch).withColumn("batch", F.lit(batch_id).cast("long"))
    delta.write.mode("overwrite").parquet(posixpath.join(root, "deltas", f"slot={batch_id % (2 * merge_every)}"))


def init_snapshot(spark: SparkSession, extract: DataFrame, root: str) -> None:
    """Start with the extract, with empty ordering columns, unless there is a snapshot already."""
    if _base(spark, root) is None:
        types = {"measured_at": "timestamp", "arrived_at": "timestamp", "update_id": "long"}
        _write_base(extract.select(*spec.EXTRACT_COLUMNS, *[F.lit(None).cast(types[c]).alias(c) for c in ORDER_COLUMNS]), root, -1, 0)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current rows: the base table with later updates applied."""
    found = _base(spark, root)
    if found is None:
        raise RuntimeError(f"no snapshot under {root}")
    batch_id, slot = found
    base = spark.read.parquet(posixpath.join(root, f"base{slot}"))
    try:
        deltas = spark.read.parquet(posixpath.join(root, "deltas"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):  # no micro-batch yet
            return base
        raise
    return merge_into_snapshot(base, deltas.where(F.col("batch") > batch_id))


def stream_merge_kpi_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Apply the feed as a stream to a snapshot that starts as the extract; return the snapshot.

    A micro-batch writes only its own updates. After `merge_every` of them, they are merged into the base table.
    """
    if merge_every < 1:
        raise ValueError("merge_every must be at least 1")
    root = out_dir or _stream_dir(spark, "snapshot", data_dir)
    init_snapshot(spark, read_table(spark, data_dir, "subscriber_kpis"), root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_delta(batch, root, batch_id, merge_every)
        merged, slot = _base(spark, root)
        if batch_id - merged >= merge_every:
            _write_base(read_snapshot(spark, root), root, batch_id, 1 - slot)

    query = (update_stream(spark, data_dir).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", posixpath.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_snapshot(spark, root).select(*spec.EXTRACT_COLUMNS, "update_id")


# ---------------------------------------------------------------- reference SQL


def _scored_updates_sql() -> str:
    from segmint.plans.scoring import score_sql
    distinct = "(SELECT DISTINCT ON (update_id) * FROM kpi_updates WHERE user_id IS NOT NULL ORDER BY update_id)"
    inner = score_sql(distinct, ("update_id", "measured_at"))
    labels = ", ".join(d.label for d in spec.CLUSTERED_DIMENSIONS)
    return f"SELECT update_id, user_id, measured_at, {labels} FROM ({inner})"


STREAM_SCORE_UPDATES_SQL = _scored_updates_sql()

STREAM_SEGMENT_COUNTS_SQL = "SELECT day, dimension, cluster, count(*) AS updates FROM (" + " UNION ALL ".join(
    f"SELECT CAST(timezone('UTC', measured_at) AS DATE) AS day, '{d.name}' AS dimension, {d.label} AS cluster "
    f"FROM ({STREAM_SCORE_UPDATES_SQL})" for d in spec.CLUSTERED_DIMENSIONS) + ") GROUP BY 1, 2, 3"


def _merge_sql() -> str:
    from segmint.plans.segmentation import MERGE_KPI_UPDATES_SQL
    return MERGE_KPI_UPDATES_SQL


STREAM_MERGE_KPI_UPDATES_SQL = _merge_sql()
