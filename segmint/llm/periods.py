"""Find stretches of text that repeat themselves word for word, and keep one period of each.

A run is a stretch of words with smallest period q, at least `least` words and `times` * q words long, that
cannot grow on either side. Runs are found by squares, as if the words arrived one by one:

* A completed block of B words, B a power of two, that starts at a multiple of B gets a catcher. It waits for
  its words to come again between B and 2 B - 1 words further on.
* A new word completes one suffix of B words for each B. Exactly one catcher can be waiting for it, so
  a word costs one comparison of hashes for each power of two.
* Catches of the same period in neighbouring blocks merge. At either end fewer than B more words can fit;
  the hashes of shorter blocks measure them.

A run of period q, B <= q < 2 B, holds such a block and its repetition, so none is missed.
Multiples of q catch the same stretch again; the smallest period stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.storage import extended
from segmint.llm.words import Words, mix, word_slices

LEAST = 24
TIMES = 3
RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def _advance(hashes: list[np.ndarray], x: np.ndarray, y: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """How many words are equal from x and from y on, with y before `stop`; less than two of the longest blocks."""
    gone = np.zeros(len(x), np.int64)
    for level in range(len(hashes) - 1, -1, -1):
        h, size = hashes[level], 1 << level
        fits = y + gone + size <= stop
        gone += size * (fits & (h[np.where(fits, x + gone, 0)] == h[np.where(fits, y + gone, 0)]))
    return gone


def _retreat(hashes: list[np.ndarray], x: np.ndarray, y: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words are equal before x and before y, with x not below `first`."""
    gone = np.zeros(len(x), np.int64)
    for level in range(len(hashes) - 1, -1, -1):
        h, size = hashes[level], 1 << level
        fits = x - gone - size >= first
        at = np.where(fits, gone + size, 0)
        gone += size * (fits & (h[x - at] == h[y - at]))
    return gone


def find_runs(words: Words, least: int = LEAST, times: int = TIMES) -> np.ndarray:
    """Runs of all rows as columns row, start, length, period, sorted in this order; starts count within the row."""
    if times < 3:
        raise ValueError("runs of fewer than three periods can escape the blocks")
    lengths = np.diff(words.bounds)
    row = words.word_rows()
    first, stop = words.bounds[:-1][row], words.bounds[1:][row]
    at = np.arange(len(row))
    place = at - first
    found = [np.zeros((0, 4), np.int64)]
    hashes: list[np.ndarray] = []  # by level, the hash of the block that starts at each word
    level = words.hashes
    size = 1
    while len(row) and times * size <= lengths.max():
        apart = size + place % size  # the distance to the one catcher that can be waiting
        met = np.flatnonzero((place >= size) & (at + size <= stop))
        met = met[level[met] == level[met - apart[met]]]
        period = apart[met]
        order = np.lexsort((met, period))
        met, period = met[order], period[order]
        follows = np.zeros(len(met), bool)
        follows[1:] = (period[1:] == period[:-1]) & (met[1:] - met[:-1] == size) & (row[met[1:]] == row[met[:-1]])
        heads = np.flatnonzero(~follows)
        tails = np.append(heads[1:], len(met))[:len(heads)] - 1
        period, begin, end = period[heads], met[heads], met[tails] + size
        begin = begin - period - _retreat(hashes, begin - period, begin, first[begin])
        end = end + _advance(hashes, end - period, end, stop[begin])
        keep = end - begin >= np.maximum(least, times * period)
        begin, end, period = begin[keep], end[keep], period[keep]
        found.append(np.column_stack([row[begin], place[begin], end - begin, period]))
        hashes.append(level)
        longer = np.zeros(len(level), np.uint64)
        longer[:len(level) - size] = mix(level[:len(level) - size] * _PAIR + level[size:])
        level, size = longer, size * 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def joined_words(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the kept words of each row, joined by one blank, and the rows' bounds."""
    rows = words.last - words.first
    kept = np.flatnonzero(keep)
    row = words.word_rows()[kept]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts[kept]] += 1
    np.subtract.at(change, words.ends[kept], 1)
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    blanks = words.ends[kept[:-1][row[1:] == row[:-1]]]
    data = words.data.copy()
    data[blanks] = 32
    inside[blanks] = True
    sizes = np.bincount(row, words.ends[kept] - words.starts[kept], rows).astype(np.int64) + np.maximum(np.bincount(row, minlength=rows) - 1, 0)
    return data[inside], np.concatenate([[0], np.cumsum(sizes)])


def without_runs(documents: DataFrame, least: int = LEAST, times: int = TIMES) -> DataFrame:
    """`documents` (text and any other columns) with `runs` and `collapsed`, which replace columns of these names.

    `runs` is sorted by start, then period, and counts words from 0. `collapsed` has the words that no run
    contains after its first period, joined by one blank. A NULL text counts as empty: no runs, and "" stays.
    Rows are independent of each other, so repeated rows and ids need no care.
    """
    rest = documents.drop("runs", "collapsed")
    schema = extended(rest, runs=RUN, collapsed="string")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                runs = find_runs(words, least, times)
                begin = words.bounds[runs[:, 0]] + runs[:, 1]
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, begin + runs[:, 3], 1)
                np.subtract.at(change, begin + runs[:, 2], 1)
                data, bounds = joined_words(words, np.cumsum(change[:-1]) == 0)
                size = words.last - words.first
                text = pa.LargeStringArray.from_buffers(size, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
                spans = pa.StructArray.from_arrays([pa.array(runs[:, i], pa.int64()) for i in (1, 2, 3)], ["start", "length", "period"])
                offsets = np.searchsorted(runs[:, 0], np.arange(size + 1)).astype(np.int32)
                part = batch.slice(words.first, size)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, spans), text], schema.names)

    return rest.mapInArrow(collapse, schema)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """For each row of `without_runs`: number of runs, the one with the most periods, and digests of runs and words.

    The run with the greatest length / period is compared exactly; of equal ones the first, then the
    shortest period counts. Without runs its four columns are NULL; the digests never are.
    """
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best))
    line = lambda run: F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string"))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return (collapsed.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
