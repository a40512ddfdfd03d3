"""Deal rows into shards so that every shard has the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked. A row's rank
as a fraction of its source's size is its place in the common order: sorted by
it, the sources interleave in proportion to their sizes, and any run of
consecutive rows holds each source in its share. The order is cut into equal runs.

No window spans a source or the table. Ranks are taken within small hash ranges
and added to the number of rows before the range, so a source with a third of
all rows is ranked by thousands of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.sources.tables import read_table

RANGES = 4096


def _rows_before(rows: DataFrame, keys: list[str], cell: str) -> DataFrame:
    """For each cell: rows in earlier cells of the same keys, and rows of the keys in all."""
    of_key = Window.partitionBy(*keys)
    return (rows.groupBy(*keys, cell).agg(F.count(F.lit(1)).alias("_in"))
            .withColumn("_before", F.sum("_in").over(of_key.orderBy(cell)) - F.col("_in"))
            .withColumn("_all", F.sum("_in").over(of_key)).drop("_in"))


def interleaved_shards(rows: DataFrame, stratum: str, identity: list[Column | str], shards: int,
                       seed: int = 17) -> DataFrame:
    """Add `shard` (int, from 0) and `slot` (long, gapless from 0 within the shard).

    Row counts of shards differ by at most one, and so do, within rounding, the
    counts of each source. `identity` are the values that tell rows apart; equal
    rows are interchangeable. NULL is a source of its own. An empty table stays
    empty; with fewer rows than shards, some shards stay empty. Names of columns
    of `rows` that begin with an underscore are reserved.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    marked = (rows.withColumn("_stratum", F.xxhash64(F.lit(seed), F.col(stratum), F.col(stratum).isNull()))
              .withColumn("_hash", F.xxhash64(F.lit(seed), *identity))
              .withColumn("_cell", F.shiftrightunsigned("_hash", 64 - (RANGES - 1).bit_length())))
    nth = F.row_number().over(Window.partitionBy("_stratum", "_cell").orderBy("_hash", *identity))
    ranked = (marked.join(_rows_before(marked, ["_stratum"], "_cell"), ["_stratum", "_cell"])
              .withColumn("_rank", F.col("_before") + nth - 1)
              .withColumn("_place", (F.col("_rank") + 0.5) / F.col("_all"))
              .withColumn("_cell", F.floor(F.col("_place") * RANGES)).drop("_before", "_all")
              .withColumn("_table", F.lit(0)))
    nth = F.row_number().over(Window.partitionBy("_table", "_cell").orderBy("_place", "_stratum", "_rank"))
    return (ranked.join(_rows_before(ranked, ["_table"], "_cell"), ["_table", "_cell"])
            .withColumn("_at", F.col("_before") + nth - 1)
            .withColumn("shard", F.expr(f"int(_at * {shards} div _all)"))
            .withColumn("slot", F.expr(f"_at - (shard * _all + {shards - 1}) div {shards}"))
            .drop("_table", "_cell", "_stratum", "_hash", "_rank", "_place", "_before", "_all", "_at"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, with its size in bytes and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleaved_shards(rows, "source", ["doc_id", "text_crc32", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
