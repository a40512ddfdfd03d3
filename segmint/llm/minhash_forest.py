"""Near-duplicate documents by a forest of MinHash signatures in several sorted orders.

Documents are sets of 3-word shingles; two link if they share at least 85 % of their union. Equal
sets count as one throughout. The work has three steps:

1. Every set gets a signature of 64 smallest hashes. Each tree of the forest sorts the signatures in
   an order of its own. Neighbours with a common prefix of two hashes form a region, and those whose whole
   signatures agree in enough places become candidates. A region with many sets goes on to deeper prefixes,
   in several new orders at once, so that a pair that links still meets. A region whose sets are alike
   anyway would not get smaller and stays together as it is.
2. Candidates are joined into clusters. No link leads out of a cluster.
3. Within each cluster, full shingle sets decide. A cluster too large for one task is cut into parts, and
   every two parts meet in a task.

A pair of 85 % shares a given prefix of two hashes with probability 0.72, and none of the 16 trees' with 1e-9. Its
signatures agree in fewer than 40 places about once in a million times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.components import components
from segmint.llm.decontaminate import sized
from segmint.llm.storage import stored
from segmint.llm.words import mix, shingle_sets, word_slices
from segmint.sources.tables import read_table

WORDS = 3
SHARE = 85  # percent of the union
HASHES = 64
TREES = 16  # each starts with two hashes of its own
AGREE = 40  # places in which the signatures of candidates agree
REGION = 1024  # sets that a region may have before its prefixes get longer
BRANCHES = 4
LEVELS = 8
ALIKE = 0.6  # share of equal places from which a large region is not divided further
CLUSTER = 2_000_000  # shingles that one task compares
HOT = 200  # at most so many sets with copies are sent to all tasks
_SEEDS = np.random.default_rng(85).integers(1, 2**63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LAST = 2**63 - 1  # stands for a missing doc_id


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each of HASHES functions over every row's hashes; 0 for a row without any."""
    found = np.zeros((len(bounds) - 1, HASHES), np.uint64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for i, (flip, factor) in enumerate(_SEEDS.T):
            found[filled, i] = np.minimum.reduceat((hashes ^ flip) * factor, bounds[filled])
    return found


def _sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, shingle hashes, bounds and set keys for each slice of a column of texts."""
    for words in word_slices(column, lower=True):
        hashes, bounds = shingle_sets(words, WORDS)
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64))
        yield words.first, hashes, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _fixed(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as a binary column."""
    width = rows.shape[1]
    offsets = np.arange(0, (len(rows) + 1) * width, width, dtype=np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), width)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds, keys in _sets(batch["text"]):
            found = signatures(hashes, bounds)
            roots = mix(found[:, 0:2 * TREES:2] + mix(found[:, 1:2 * TREES:2]) + np.arange(TREES, dtype=np.uint64))
            n = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(first, len(n)).select(["doc_id", "text_key"]).columns, pa.array(keys.view(np.int64), mask=n == 0), pa.array(n, pa.int64()),
                 _fixed((mix(found) & np.uint64(255)).astype(np.uint8)), _fixed(roots.view(np.uint8))],
                ["doc_id", "text_key", "key", "n_shingles", "signature", "roots"])


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each set and tree."""
    for batch in batches:
        at = np.repeat(np.arange(len(batch)), TREES)
        roots = _bytes(batch["roots"], 8 * TREES).view(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(roots), batch["signature"].take(pa.array(at)), batch["key"].take(pa.array(at))], ["region", "signature", "key"])


def spanning_links(size: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all similar pairs connect; similar(one, others) tells which others are."""
    left = np.ones(size, bool)
    found = []
    for start in range(size):
        waiting = [start] if left[start] else []
        left[start] = False
        while waiting:
            one = waiting.pop()
            others = np.flatnonzero(left)
            met = others[similar(one, others)] if len(others) else others
            left[met] = False
            waiting += met.tolist()
            found += [(one, other) for other in met.tolist()]
    return found


def _stars(keys: np.ndarray, one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Pairs that link each row with the smallest key that links lead to; trees that find the same group give the same pairs."""
    centre = keys
    while True:
        nearer = centre.copy()
        np.minimum.at(nearer, one, centre[other])
        np.minimum.at(nearer, other, nearer[one])
        if (nearer == centre).all():
            return _rows(centre[centre != keys], keys[centre != keys])
        centre = nearer


def _grow(last_level: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk through regions in sorted order.

    Gives candidates (a, b) and, with a signature, the rows of large regions: a new region and a key.
    """
    def deeper(region: int, signs: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        """The same places of the signatures for all rows of a region, others for each region."""
        seed = int(region) % 2**64
        places = np.random.default_rng(seed).permutation(HASHES)[:2 * BRANCHES].reshape(BRANCHES, 2)
        values = signs[:, places].astype(np.uint64) @ np.array([1, 256], np.uint64) + np.arange(BRANCHES, dtype=np.uint64) * np.uint64(65536)
        new = mix(values + mix(np.array([seed], np.uint64)))
        return _rows(new.ravel().view(np.int64), np.repeat(keys, BRANCHES), np.repeat(signs, BRANCHES, axis=0))

    def together(keys: np.ndarray) -> pa.RecordBatch:
        return _rows(np.repeat(keys[:1], len(keys) - 1), keys[1:])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (0, np.zeros((0, HASHES), np.uint8), np.zeros(0, np.int64))  # the rows of the last region so far
        large = None  # what happens to the rest of a large region: "deeper" or "together"
        for batch in batches:
            if not len(batch):
                continue
            regions, signs, keys = batch["region"].to_numpy(), _bytes(batch["signature"], HASHES), batch["key"].to_numpy()
            if len(held[2]) and held[0] == regions[0]:
                signs, keys = np.concatenate([held[1], signs]), np.concatenate([held[2], keys])
                regions = np.concatenate([np.full(len(held[2]), held[0]), regions])
            elif len(held[2]):
                yield from settle(*held, large)
                large = None
            cuts = np.append(np.flatnonzero(np.append(True, regions[1:] != regions[:-1])), len(regions))
            if len(cuts) > 2:
                yield from settle(regions[0], signs[:cuts[1]], keys[:cuts[1]], large)
                large = None
                yield from settle_many(cuts[1:-1], regions, signs, keys)
            a = cuts[-2]
            held = (regions[a], signs[a:], keys[a:])
            if len(keys) - a > REGION:  # pass on what is there but for the first row, which the next ones need
                large = large or choose(signs[a:])
                yield deeper(regions[a], signs[a + 1:], keys[a + 1:]) if large == "deeper" else together(keys[a:])
                held = (regions[a], signs[a:a + 1], keys[a:a + 1])
        if len(held[2]):
            yield from settle(*held, large)

    def choose(signs: np.ndarray) -> str:
        half = len(signs) // 2
        return "together" if last_level or (signs[:half] == signs[half:2 * half]).mean() >= ALIKE else "deeper"

    def settle(region: int, signs: np.ndarray, keys: np.ndarray, large: str | None) -> Iterator[pa.RecordBatch]:
        if large or len(keys) > REGION:
            yield deeper(region, signs, keys) if (large or choose(signs)) == "deeper" else together(keys)
        elif len(keys) > 1:
            pairs = spanning_links(len(signs), lambda one, others: (signs[others] == signs[one]).sum(1) >= AGREE)
            yield _stars(keys, *np.array(pairs, np.int64).reshape(-1, 2).T)

    def settle_many(cuts: np.ndarray, regions: np.ndarray, signs: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Regions between the cuts: small ones all at once, by the distance of their rows."""
        sizes = np.diff(cuts)
        for a, size in zip(cuts[:-1][sizes > 8], sizes[sizes > 8], strict=True):
            yield from settle(regions[a], signs[a:a + size], keys[a:a + size], None)
        found = []
        for apart in range(1, 8):
            some = (sizes > apart) & (sizes <= 8)
            n = sizes[some] - apart
            one = np.repeat(cuts[:-1][some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append((one[(signs[one] == signs[one + apart]).sum(1) >= AGREE], apart))
        yield _stars(keys, np.concatenate([one for one, _ in found]), np.concatenate([one + apart for one, apart in found]))

    return walk


def _rows(a: np.ndarray, b: np.ndarray, signs: np.ndarray | None = None) -> pa.RecordBatch:
    signature = pa.nulls(len(a), pa.binary()) if signs is None else _fixed(signs)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), signature], ["a", "b", "signature"])


def candidates(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys that connect all sets (key, signature, roots) whose signatures are similar."""
    rows = sets.select("key", "signature", "roots").mapInArrow(_plant, "region long, signature binary, key long")
    found = None
    for level in range(LEVELS):
        walked = (rows.repartition("region").sortWithinPartitions("region", "signature", "key")
                  .mapInArrow(_grow(level == LEVELS - 1), "a long, b long, signature binary"))
        walked = stored(walked, "forest")
        pairs = walked.where("signature is null").select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
        rows = walked.where("signature is not null").select(F.col("a").alias("region"), "signature", F.col("b").alias("key"))
        if rows.isEmpty():
            break
    return found


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, bounds, keys in _sets(batch["text"]):
            signs = (mix(signatures(hashes, bounds)) & np.uint64(255)).astype(np.uint8)
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), _fixed(signs), sets], ["key", "signature", "shingles"])


def _cluster_links(table: pa.Table) -> pa.Table:
    """Links between the full sets of a cluster."""
    table = table.sort_by([("first", "ascending"), ("key", "ascending")]).combine_chunks()  # a repeated task must find the same links
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    signs = _bytes(table["signature"], HASHES)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(distinct), bool)

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        linked = (signs[others] == signs[one]).sum(1) >= AGREE
        close = others[linked]
        if len(close):
            mine = tokens[starts[one]:starts[one] + sizes[one]]
            mark[mine] = True
            n = sizes[close]
            begins = np.cumsum(n) - n
            both = np.add.reduceat(mark[tokens[np.repeat(starts[close] - begins, n) + np.arange(n.sum())]].astype(np.int64), begins)
            mark[mine] = False
            linked[linked] = both * 100 >= SHARE * (sizes[one] + n - both)
        return linked

    pairs = np.array(spanning_links(len(sets), similar), np.int64).reshape(-1, 2)
    ends = pa.StructArray.from_arrays([table[c].combine_chunks().cast(pa.int64()) for c in ("first", "key")], ["first", "key"])
    return pa.table({"a": ends.take(pa.array(pairs[:, 0])), "b": ends.take(pa.array(pairs[:, 1]))})


def confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between sets that share enough shingles, within the clusters that `pairs` make.

    A set is named by `first`, its smallest doc_id, and its key.
    """
    clusters = components(pairs).withColumnsRenamed({"node": "key", "component": "cluster"})
    members = stored(clusters.join(sets.select("key", "first", "text_key", "n_shingles"), "key"), "clusters")
    parts = (members.groupBy("cluster").agg(F.ceil(2 * F.sum("n_shingles") / CLUSTER).alias("parts")).where("parts > 2"))
    large = members.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    large = large.withColumn("other", other).select(F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other")).alias("cluster"), "key", "first")
    placed = members.join(parts, "cluster", "left_anti").select("cluster", "key", "first").unionByName(large)
    held = texts.select("text_key", "text").join(sized(members.select("text_key").distinct()), "text_key", "left_semi").dropDuplicates(["text_key"])
    full = held.select("text").mapInArrow(_pack, "key long, signature binary, shingles binary")
    end = "struct<first:long,key:long>"
    return placed.join(full, "key").groupBy("cluster").applyInArrow(_cluster_links, f"a {end}, b {end}")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept) for documents (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document's own included, and `kept` marks
    the documents that have it. Documents without words or text have no shingles and link with nothing.
    Letters A-Z count as lower case. Rows that repeat a doc_id are linked like any others; NULL is the largest doc_id.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stored(texts.mapInArrow(_sign, "doc_id long, text_key long, key long, n_shingles long, signature binary, roots binary"), "signatures")
    sets = stored(signed.where("key is not null").groupBy("key")
                  .agg(F.min(F.coalesce("doc_id", F.lit(_LAST))).alias("first"), F.count(F.lit(1)).alias("copies"), F.min("text_key").alias("text_key"),
                       F.max("n_shingles").alias("n_shingles"), F.max("signature").alias("signature"), F.max("roots").alias("roots")), "shingle-sets")
    groups = components(confirmed(candidates(sets), sets, texts)).select(F.col("node.key").alias("key"), F.col("component.first").alias("component"))
    named = stored(sets.select("key", "first", "copies").join(groups, "key", "left").where("copies > 1 or component is not null")
                   .select("key", "copies", F.nullif(F.coalesce("component", "first"), F.lit(_LAST)).alias("component")), "set-groups")
    # A set with very many copies would send them all to one task.
    hot = named.where(F.col("copies") * HOT > signed.count())
    keys = [row["key"] for row in hot.select("key").collect()]
    often = F.coalesce(F.col("key").isin(keys), F.lit(False))
    rows = signed.select("doc_id", "n_shingles", "key")
    found = (rows.where(often).join(F.broadcast(hot.select("key", "component")), "key")
             .unionByName(rows.where(~often & F.col("key").isNotNull()).join(named.where(~F.col("key").isin(keys)).select("key", "component"), "key", "left"))
             .unionByName(rows.where("key is null").withColumn("component", F.lit(None).cast("long"))))
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
