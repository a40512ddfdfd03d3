"""Find benchmark items inside documents, in DataFrame functions alone.

Texts are compared by shingles of five lower-case words, in windows as long as the
item. A window that is similar to an item shares shingles with it, so windows are
laid only where a shared shingle lines up with its place in the item. Where the text ends before a window
does, windows also start at every shared shingle. No other window is more similar. Every window is then compared exactly, by shingles weighted
with how often they occur.

Fingerprints such as SimHash take no part. Similar short texts differ in so many bits that a radius which keeps
them all would keep most unrelated windows too.

All work is on distinct texts; copies only take part in the final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.storage import stored
from segmint.sources.tables import read_table

WORDS = 5
BROADCAST_ROWS = 500_000


def sized(df: DataFrame, rows: int | None = None) -> DataFrame:
    """A stored table, sent to all executors if it has few narrow rows; else joined by shuffle."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def text_key(column: str = "text") -> Column:
    return F.xxhash64(F.lower(column))


def split_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles(texts: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """Rows (key, n_words, at, size, hash): every run of words of each length in `sizes`, from place 1."""
    def runs(size: int) -> Column:
        starts = F.when(F.size("words") >= size, F.sequence(F.lit(1), F.size("words") - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), F.xxhash64(F.slice("words", i, F.lit(size))).alias("hash")))

    # The words are a column of their own: inside the function above they would be split anew for each run.
    held = texts.select(key, split_words(F.col("text")).alias("words"))
    return held.select(key, F.size("words").alias("n_words"), F.explode(F.concat(*map(runs, sizes))).alias("s")).select(key, "n_words", "s.at", "s.size", "s.hash")


def window_shingles(windows: DataFrame, held: DataFrame) -> DataFrame:
    """Rows (text_key, item, start, length, hash): the shingles of every window, out of those of its text.

    Each window has as many places as its item has shingles. Spark expects no more places than windows
    and would send them all through the driver, so the kind of join is given.
    """
    places = windows.withColumn("at", F.explode(F.expr("sequence(start + 1, start + int(length))")))
    return places.hint("merge").join(held, ["text_key", "at", "size"]).select("text_key", "item", "start", "length", "hash")


def contaminated(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Rows (doc_id, item_id, start, similarity, text_key): documents with a window like a benchmark item.

    `start` is the window's first word (from 0) where the similarity is highest. An item with fewer than five words is one
    shingle; items and documents without words match nothing. Documents
    without a match have no row; repeated documents and items have a row each.
    """
    short = F.least(F.size(split_words(F.col("text"))), F.lit(WORDS))
    items = stored(benchmark.where("text is not null").select("item_id", "text", text_key().alias("item"), short.alias("words"))
                   .where("words > 0"), "benchmark-items")
    sizes = sorted(r["words"] for r in items.select("words").distinct().collect())  # at most five values
    if not sizes:
        return documents.select("doc_id").limit(0).selectExpr("doc_id", "cast(null as bigint) item_id", "0 start", "0d similarity", "0L text_key")
    per_size = [shingles(items.where(F.col("words") == s).dropDuplicates(["item"]), "item", [s]) for s in sizes]
    parts = per_size[0]
    for more in per_size[1:]:
        parts = parts.unionByName(more)
    parts = stored(parts, "benchmark-shingles")
    lengths = parts.groupBy("item", "size").agg(F.count(F.lit(1)).alias("length"))

    texts = documents.where("text is not null").select(text_key().alias("text_key"), "text")
    lined_up = shingles(texts, "text_key", sizes).join(sized(parts.withColumnsRenamed({"at": "item_at", "n_words": "item_words"})), ["hash", "size"])
    starts = F.array(F.greatest(F.col("at") - F.col("item_at"), F.lit(0)),
                     F.when(F.col("at") - 1 + F.col("item_words") > F.col("n_words"), F.col("at") - 1))
    windows = stored(lined_up.select("text_key", "item", F.explode(F.array_compact(starts)).alias("start")).distinct()
                     .join(lengths, "item"), "benchmark-windows")

    touched = windows.select("text_key").distinct()
    held = shingles(texts.join(sized(touched), "text_key", "left_semi").dropDuplicates(["text_key"]), "text_key", sizes)
    inside = window_shingles(windows, held)

    window = ["text_key", "item", "start", "length"]
    in_item = parts.groupBy("item", "hash").agg(F.count(F.lit(1)).alias("there"))
    in_window = inside.groupBy(*window, "hash").agg(F.count(F.lit(1)).alias("here"))
    compared = (in_window.join(in_item, ["item", "hash"], "left").groupBy(*window)
                .agg(F.sum(F.least("here", F.coalesce("there", F.lit(0)))).alias("both"), F.sum("here").alias("here"))
                .withColumn("similarity", F.col("both") / (F.col("here") + F.col("length") - F.col("both")))
                .where(F.col("similarity") >= similarity))
    best = compared.groupBy("text_key", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    found = stored(best.join(items.select("item", "item_id"), "item").select("text_key", "item_id", (-F.col("best.back")).alias("start"), "best.similarity"), "benchmark-leaks")
    return (documents.where("text is not null").select("doc_id", text_key().alias("text_key")).join(found, "text_key")
            .select("doc_id", "item_id", "start", "similarity", "text_key"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage like a benchmark item; further columns may have any names."""
    leaked = stored(contaminated(documents, benchmark).select("text_key").distinct(), "leaked-texts")
    return documents.join(sized(leaked), F.xxhash64(F.lower(documents["text"])) == leaked["text_key"], "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage like a benchmark item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_key")
