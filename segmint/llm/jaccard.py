"""Near-duplicate documents by an exact join in the Jaccard metric.

Documents are sets of 5-word shingles; two link if they share at least 80 % of their union, that
is, if their distance is at most 0.2. Distances obey the triangle inequality, so a few
pivots settle most pairs:

1. Documents are brought into regions by their shingles with the smallest hashes: two that link
   have some of these in common, and all documents that share one join the region of the
   smallest among them. Those with too few shared shingles to link with anything drop out.
2. A region that is too large for one task is cut by pivots into Voronoi cells. A
   document goes to its nearest pivot, and also to each one at most 0.4 further away: only
   there can documents that link with it have gone. Those more than 0.3 from all pivots share a
   cell, and no cell reaches further than 0.5. Cells are cut again in the same way.
3. Within a region, documents are compared only where their distances to each of a few
   pivots differ by at most 0.2 and they share one of their rarest shingles.

Copies count once throughout. Links are found as far as components need them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.llm.components import components
from segmint.llm.decontaminate import sized
from segmint.llm.storage import free_name, stored
from segmint.llm.words import shingle_sets, word_slices
from segmint.operators.labels import skew_safe_join
from segmint.sources.tables import read_table

WORDS = 5
SHARE = 80  # percent of the union
REACH = 1 - SHARE / 100 + 1e-9  # the largest distance of two texts that link
REGION = 8000
PIVOTS = 16
NEAR = 0.3
DEPTH = 2


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for words in word_slices(batch["text"], lower=True):
            hashes, bounds = shingle_sets(words, WORDS)
            yield batch.slice(words.first, words.last - words.first), hashes, bounds


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, _, bounds in _sets(batches):
        yield pa.RecordBatch.from_arrays([part["doc_id"], part["key"], pa.array(np.diff(bounds))], ["doc_id", "key", "n_shingles"])


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest shingle hashes of each text: as many as must hold a tenth of its shingles in common
    with any text that it links with. `needed` is how many of them must occur elsewhere."""
    for part, hashes, bounds in _sets(batches):
        keys, once = np.unique(part["key"].to_numpy(), return_index=True)
        n = np.diff(bounds)[once]
        keys, once, n = keys[n > 0], once[n > 0], n[n > 0]
        taken = n - (SHARE * n + 99) // 100 + 1 + n // 10
        at = np.repeat(bounds[once] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[at].view(np.int64)), pa.array(np.repeat(keys, taken)), pa.array(np.repeat(1 + 8 * n // 100, taken).astype(np.int32))],
            ["sign", "key", "needed"])


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by sign and key: (key, leader, needed) for each text of a sign that several texts have."""
    held = None  # sign, leader, last key, needed of the leader, whether the leader was given out
    for batch in batches:
        signs, keys, needed = (batch[c].to_numpy() for c in ("sign", "key", "needed"))
        if not len(signs):
            continue
        fresh = np.append(held is None or held[0] != signs[0], signs[1:] != signs[:-1])
        again = ~fresh & (keys == np.append(held[2] if held else 0, keys[:-1]))
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(signs)), -1))
        leader = np.where(first >= 0, keys[first], held[1] if held else 0)
        out = ~fresh & ~again
        led = np.unique(first[out & (first >= 0)])  # leaders with followers in this batch
        told = np.zeros(len(signs), bool)
        told[led] = True
        more = held is not None and not held[4] and bool((out & (first < 0)).any())
        rows = [np.concatenate([x[out], y[led], np.array([z] if more else [], np.int64)]) for x, y, z in (
            (keys, keys, held and held[1]), (leader, keys, held and held[1]), (needed, needed, held and held[3]))]
        last = first[-1]
        held = (signs[-1], leader[-1], keys[-1], needed[last] if last >= 0 else held[3], bool(told[last]) if last >= 0 else held[4] or more)
        yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2].astype(np.int32))], ["key", "leader", "needed"])


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that are connected by pairs with enough in common.

    Two sets that link have one of their rarest shingles in common, and their distances to any
    pivot differ by at most 0.2. What passes both tests is compared in full, unless it is connected already.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    if not starts[-1]:
        return []
    _, tokens, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((tokens, seen[tokens], owners))  # rare shingles first within each set
    tokens = tokens[order]
    rare = np.arange(len(tokens)) - starts[owners] <= (sizes - (SHARE * sizes + 99) // 100)[owners]
    rare &= seen[tokens] > 1
    by_token = np.flatnonzero(rare)[np.argsort(tokens[rare], kind="stable")]
    holders = owners[by_token]  # the sets that have a shingle among their rarest, by shingle
    count = np.bincount(tokens[by_token], minlength=len(seen))
    first = np.cumsum(count) - count
    mark = np.zeros(len(seen), bool)

    def distances(one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each of the others links with a set, and its distance."""
        mark[tokens[starts[one]:starts[one + 1]]] = True
        n = sizes[others]
        begins = np.cumsum(n) - n
        both = np.add.reduceat(mark[tokens[np.repeat(starts[others] - begins, n) + np.arange(n.sum())]].astype(np.int64), begins)
        mark[tokens[starts[one]:starts[one + 1]]] = False
        union = sizes[one] + n - both
        return both * 100 >= SHARE * union, 1 - both / union

    filled = np.flatnonzero(sizes)
    pivots = filled[np.linspace(0, len(filled) - 1, min(len(filled), 4)).astype(int)]
    away = np.ones((len(pivots), len(sets)))
    for row, pivot in zip(away, pivots, strict=True):
        row[filled] = distances(pivot, filled)[1]
    group = np.arange(len(sets))
    out = []
    for one in filled:
        mine = tokens[starts[one]:starts[one + 1]][rare[starts[one]:starts[one + 1]]]
        n = count[mine]
        begins = np.cumsum(n) - n
        met = np.unique(holders[np.repeat(first[mine] - begins, n) + np.arange(n.sum())])
        met = met[group[met] != group[one]]
        met = met[(np.abs(away[:, met] - away[:, [one]]) <= REACH).all(0)]
        if len(met):
            met = met[distances(one, met)[0]]
            groups, at = np.unique(group[met], return_index=True)
            out += [(int(one), int(other)) for other in met[at]]
            group[np.isin(group, groups)] = group[one]
    return out


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch["shingles"].to_pylist(), batch["pivot_shingles"].to_pylist(), strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            found.append(1 - both / (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch["region"], batch["key"], batch["pivot"], pa.array(found, pa.float64())], ["region", "key", "pivot", "distance"])


def _cells(regions: DataFrame, shingles: DataFrame) -> DataFrame:
    """Cut regions (region, key) by pivots: nearest cell and all cells within the window."""
    rank = F.struct(F.xxhash64("region", "key").alias("rank"), "key")
    # The smallest hash in each of several lanes makes a random pivot without sorting a region.
    pivots = (regions.groupBy("region", F.pmod(F.xxhash64("key"), F.lit(PIVOTS)).alias("lane")).agg(F.min(rank).alias("p"))
              .select("region", F.col("p.key").alias("pivot")))
    pivots = pivots.join(shingles.select(F.col("key").alias("pivot"), F.col("shingles").alias("pivot_shingles")), "pivot")
    pairs = regions.join(shingles, "key").join(pivots, "region").select("region", "key", "shingles", "pivot", "pivot_shingles")
    measured = stored(pairs.mapInArrow(_distances, "region long, key long, pivot long, distance double"), "pivot-distances")
    # Of pivots close to each other one is enough: else their surroundings would be in the cells of all.
    chosen = measured.where("key = pivot").select("region", "key").distinct()
    spare = (measured.where((F.col("pivot") < F.col("key")) & (F.col("distance") <= NEAR + REACH)).join(chosen, ["region", "key"], "left_semi")
             .select("region", F.col("key").alias("pivot")).distinct())
    measured = measured.join(spare, ["region", "pivot"], "left_anti")
    nearest = measured.groupBy("region", "key").agg(F.min("distance").alias("nearest"))
    cells = (measured.join(nearest, ["region", "key"])
             .where((F.col("distance") <= NEAR + REACH) & (F.col("distance") <= F.col("nearest") + 2 * REACH)).select("region", "pivot", "key"))
    far = nearest.where(F.col("nearest") > NEAR).select("region", F.lit(None).cast("long").alias("pivot"), "key")
    return cells.unionByName(far).select(F.xxhash64("region", "pivot", F.col("pivot").isNull()).alias("region"), "key")


def _tiles(regions: DataFrame, sizes: DataFrame) -> DataFrame:
    """Cut regions that pivots cannot divide into tiles, and bring every two tiles together in a region."""
    tiles = sizes.withColumn("tiles", F.ceil(2 * F.col("count") / REGION)).select("region", "tiles")
    placed = regions.join(tiles, "region").withColumn("tile", F.pmod(F.xxhash64("key", F.lit(1)), F.col("tiles")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    return placed.withColumn("other", other).select(F.xxhash64("region", F.least("tile", "other"), F.greatest("tile", "other")).alias("region"), "key")


def bounded_regions(regions: DataFrame, shingles: DataFrame) -> DataFrame:
    """Regions of about REGION texts at most, in which every pair that links still meets."""
    done = None
    for depth in range(DEPTH + 1):
        sizes = regions.groupBy("region").count().where(F.col("count") > REGION)
        large = stored(sizes, "large-regions")
        small = regions.join(large, "region", "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        rest = regions.join(large, "region", "left_semi")
        if depth == DEPTH:
            return done.unionByName(_tiles(rest, large))
        regions = stored(_cells(rest, shingles), "cells")
    return done


def _region_links(table: pa.Table) -> pa.Table:
    table = table.sort_by("key")  # rows arrive in any order, and a repeated task must find the same links
    keys = table["key"].to_pylist()
    pairs = linked([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
    return pa.table({"a": pa.array([keys[a] for a, _ in pairs], pa.int64()), "b": pa.array([keys[b] for _, b in pairs], pa.int64())})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, key, leads) for documents (doc_id, text); `key` is a hash of the text.

    component_id is the smallest doc_id that links lead to, the document's own
    included. Documents without words or text have no shingles and link with nothing. Letters
    A-Z count as lower case. Rows that repeat a doc_id are linked like any others. `leads` marks the
    smallest pair of doc_id and key in each component, NULL being the largest doc_id.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("key"))
    sizes = stored(texts.mapInArrow(_sizes, "doc_id long, key long, n_shingles long"), "set-sizes")
    signs = texts.where("text is not null").select("key", "text").mapInArrow(_signs, "sign long, key long, needed int")
    led = signs.repartition("sign").sortWithinPartitions("sign", "key").mapInArrow(_lead, "key long, leader long, needed int")
    counts = led.groupBy("key", "leader").agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed"))
    of_text = Window.partitionBy("key")
    # Two texts that link share at least `needed` signs of either. Each may leave the regions
    # that account for less than half of these, and they still meet in one.
    rarest = F.sum("n").over(of_text.orderBy("n", "leader").rowsBetween(Window.unboundedPreceding, 0))
    regions = stored(counts.withColumn("all", F.sum("n").over(of_text)).withColumn("rarest", rarest)
                     .where("all >= needed and rarest * 2 > needed - 1").select(F.col("leader").alias("region"), "key"), "regions")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes, bounds in _sets(batches):
            yield pa.RecordBatch.from_arrays([part["key"], pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["key", "shingles"])

    held = texts.select("key", "text").join(sized(stored(regions.select("key").distinct(), "region-members")), "key", "left_semi").dropDuplicates(["key"])
    shingles = stored(held.mapInArrow(pack, "key long, shingles binary"), "region-shingles")
    links = (bounded_regions(regions, shingles).join(shingles, "key").select("region", "key", "shingles")
             .groupBy("region").applyInArrow(_region_links, "a long, b long"))
    return _named(sizes, components(links))


def _named(sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every row of `sizes` the smallest doc_id of its component; `groups` has (node, component) for linked texts.

    Copies become one row per text before the joins, and hot texts and families stay out of the shuffles.
    """
    pair = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    worded = F.col("n_shingles") > 0
    texts = sizes.where(worded).groupBy("key").agg(F.min(pair).alias("first"))
    texts = stored(texts.join(groups.withColumnRenamed("node", "key"), "key", "left")
                   .select("key", "first", F.coalesce("component", "key").alias("family")), "families-of-texts")
    # Texts that link with nothing lead themselves; only larger families need a join.
    leaders = texts.groupBy("family").agg(F.min("first").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    led = skew_safe_join(texts, stored(leaders, "leaders"), "family", "left").select("key", F.coalesce("leader", "first").alias("leader"))
    rows = skew_safe_join(sizes.where(worded), stored(led, "led-texts"), "key")
    found = rows.select("doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "key", F.col("leader").eqNullSafe(pair).alias("leads"))
    return found.unionByName(sizes.where(~worded).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "key", F.lit(True).alias("leads")))


def one_of_each(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each family: the smallest doc_id, NULL last; of rows that share it, one.

    Documents without words have no family; of those with equal doc_id and text, one stays.
    """
    found = stored(near_duplicates(documents), "families")
    row_id = free_name(documents, "row_id")
    marked = documents.withColumn(row_id, F.struct("doc_id", F.xxhash64("text").alias("key")))
    row = F.struct("doc_id", "key").alias(row_id)
    other = found.where(~F.col("leads")).select(row).distinct()
    again = found.where("leads").groupBy("doc_id", "key").count().where("count > 1").select(row)
    kept = marked.join(sized(stored(other.unionByName(again), "dropped-rows")), row_id, "left_anti")
    return kept.unionByName(marked.join(sized(stored(again, "repeated-rows")), row_id, "left_semi").dropDuplicates([row_id])).drop(row_id)


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and its family of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("key", "leads")
