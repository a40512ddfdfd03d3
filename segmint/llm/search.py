"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors become integers: floor(scale * x) for each component. Similar vectors are
put side by side and cut into blocks; a block keeps the largest and smallest value of
every component. For a query, the sum over components of the largest possible
product bounds every score in the block. Blocks are scored in falling order of
that bound, until it lies below the k-th best score found: what is left cannot
enter the result.

Packs of blocks and packs of queries are rows of ordinary tables. Each pack of
queries meets each pack of blocks once, and only k rows for each meeting go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint.llm.storage import stored
from segmint.sources.tables import read_table

BLOCK_ROWS = 128
PACK_ROWS = 8192
QUERY_ROWS = 1024
LARGEST = 2**63 - 1024  # the largest double that fits in 64 bits

_PACK = "pack long, width int, ids binary, own binary, vectors binary"
_HITS = "query_own long, query_id long, vec_id long, own long, score long"


def _arrange(vectors: np.ndarray) -> np.ndarray:
    """An order of rows that puts vectors with the same strongest components side by side."""
    if not vectors.size:
        return np.arange(len(vectors))
    strongest = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :3]
    signs = np.take_along_axis(vectors, strongest, 1) < 0
    return np.lexsort((strongest * 2 + signs).T[::-1])


def pack_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Integer vectors of `rows` (vec_id, embedding), up to PACK_ROWS in a row.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACK_ROWS:
                yield from packed(held)
                held, size = [], 0
        if held:
            yield from packed(held)

    def packed(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table["embedding"].combine_chunks()
        widths = np.asarray(lists.value_lengths().fill_null(0), np.int64)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            values = lists.take(pa.array(at)).flatten()
            grid = np.asarray(values.to_numpy(zero_copy_only=False), np.float64).reshape(len(at), width)
            good = np.isfinite(grid).all(1)
            with np.errstate(over="ignore"):
                at, grid = at[good], np.clip(np.floor(scale * grid[good]), -LARGEST, LARGEST).astype(np.int64)
            order = _arrange(grid)
            ids, own = (np.asarray(table[c].to_numpy(), np.int64)[at][order] for c in ("vec_id", "own"))
            grid = grid[order]
            for i in range(0, len(at), PACK_ROWS):
                part = slice(i, i + PACK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(own[i])]), pa.array([int(width)], pa.int32()), *(pa.array([x[part].tobytes()], pa.binary()) for x in (ids, own, grid))],
                    ["pack", "width", "ids", "own", "vectors"])

    good = rows.where("vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)")
    return good.select("vec_id", "embedding", F.monotonically_increasing_id().alias("own")).mapInArrow(pack, _PACK)


def _unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, own, vectors = (np.frombuffer(row[side + c], np.int64) for c in ("ids", "own", "vectors"))
    return ids, own, vectors.reshape(len(ids), -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum stays below 2**53; cut to LARGEST beyond 64 bits."""
    most = lambda x: float(np.abs(x).max(initial=0))
    bound = most(a) * most(b) * max(1, a.shape[1])
    if bound < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if bound < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), -LARGEST, LARGEST).astype(np.int64)


def best_in_pack(queries: np.ndarray, query_own: np.ndarray, ids: np.ndarray, own: np.ndarray, vectors: np.ndarray,
                 k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores (queries x k) of each query's best vectors; position -1 where there are fewer.

    Equal scores go to the smaller id; a query's own row is no candidate. Blocks that cannot reach a query's `least` score are left out.
    """
    width = min(queries.shape[1], vectors.shape[1])  # components that one side lacks count as zero
    queries, vectors = queries[:, :width], vectors[:, :width]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = (f.reduceat(vectors, starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = _products(np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]), np.hstack([high, low]))
    turns = np.argsort(-bounds, axis=1, kind="stable")
    lowest = -np.iinfo(np.int64).max
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), -1)
    going = np.arange(len(queries))
    for turn in range(len(starts)):
        block = turns[going, turn]
        alive = bounds[going, block] >= np.maximum(scores[going, -1], least[going])
        going, block = going[alive], block[alive]
        if not len(going):
            break
        for b in np.unique(block):
            who = going[block == b]
            rows = np.arange(starts[b], min(starts[b] + BLOCK_ROWS, len(ids)))
            new = _products(queries[who], vectors[rows])
            new[query_own[who][:, None] == own[rows]] = lowest
            all_scores = np.hstack([scores[who], new])
            all_found = np.hstack([found[who], np.broadcast_to(rows, new.shape)])
            all_found[all_scores == lowest] = -1
            order = np.lexsort((np.where(all_found < 0, 0, ids[all_found]), -all_scores), axis=1)[:, :k]
            scores[who], found[who] = (np.take_along_axis(x, order, 1) for x in (all_scores, all_found))
    return found, scores


def top_k(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The `k` best rows for each row that `is_query` (a condition on vec_id) selects, from all other rows.

    Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    vec_id. Rows may repeat a vec_id: each is a query and a candidate of its
    own. Components that the shorter of two vectors lacks count as zero. Rows
    with a NULL vec_id take no part. Components and scores beyond 64 bits count as the
    largest number that fits, with their sign.
    """
    packs = stored(pack_vectors(rows.select("vec_id", "embedding"), scale), "vector-packs")
    queries = pack_queries(packs, is_query)
    # Queries are copied to as many lanes as the cluster can work on, but not to more than there are packs.
    n_lanes = max(1, min(packs.count(), 4 * rows.sparkSession.sparkContext.defaultParallelism))
    lanes = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(n_lanes - 1))))
    blocks = packs.withColumn("lane", F.pmod(F.xxhash64("pack", "width"), F.lit(n_lanes)).cast("int"))
    meetings = lanes.select("lane", *(F.col(c).alias("q_" + c) for c in ("ids", "own", "vectors"))).join(
        blocks.select("lane", "ids", "own", "vectors"), "lane")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, least = None, None  # the queries of the row before and the scores that k vectors reach already
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                q_ids, q_own, q = _unpack(row, "q_")
                ids, own, vectors = _unpack(row, "")
                if row["q_own"] != before:
                    before, least = row["q_own"], np.full(len(q), -LARGEST)
                found, scores = best_in_pack(q, q_own, ids, own, vectors, k, least)
                who, at = np.nonzero((found >= 0) & (scores >= least[:, None]))
                least = np.maximum(least, scores[:, -1])
                hit = found[who, at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (q_own[who], q_ids[who], ids[hit], own[hit], scores[who, at])],
                    [f.split()[0] for f in _HITS.split(", ")])

    best = Window.partitionBy("query_own").orderBy(F.desc("score"), "vec_id", "own")
    return (meetings.mapInArrow(search, _HITS).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def pack_queries(packs: DataFrame, is_query: Column) -> DataFrame:
    """The vectors of `packs` whose vec_id is a query, gathered into packs of up to QUERY_ROWS."""
    def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own, vectors = _unpack(row, "")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(own), pa.array([v.tobytes() for v in vectors], pa.binary())], ["vec_id", "own", "vector"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows = held.setdefault(len(row["vector"]), [])
                rows.append(row)
                if len(rows) == QUERY_ROWS:
                    yield gathered(held.pop(len(row["vector"])))
        for rows in held.values():
            yield gathered(rows)

    def gathered(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "ids": np.array([r["vec_id"] for r in rows], np.int64).tobytes(),
            "own": np.array([r["own"] for r in rows], np.int64).tobytes(),
            "vectors": b"".join(r["vector"] for r in rows)}])

    single = packs.mapInArrow(one_by_one, "vec_id long, own long, vector binary").where(is_query)
    return single.mapInArrow(gather, "ids binary, own binary, vectors binary")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
