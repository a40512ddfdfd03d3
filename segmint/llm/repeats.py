"""Remove passages that already stand in an earlier text, by hashes of 20-word windows.

A window is 20 consecutive words. It repeats if an equal one starts earlier, in a smaller doc_id
or further up in the same document. The words of all repeated windows go. Repeated windows that
overlap or touch are joined into factors; the windows of a factor can repeat different places.

The reference index is cut into blocks by the hash of the windows, and every document
meets every block through the windows it sends there. Few are sent: each window has an
anchor, the 8-word run in it with the smallest hash. Equal windows have equal
anchors, so windows whose anchor occurs once in all texts cannot repeat.

Blocks are read in sorted order as streams, so no group is held in memory.
A task settles on the spot what it can tell from its own texts, and sends one place of a common passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.words import Words, run_hashes, word_slices
from segmint.sources.tables import read_table

WINDOW = 20
ANCHOR = 8
_PLACES = "hash long, doc_id long, key long, start int, later boolean"
_NAMES = [f.split()[0] for f in _PLACES.split(", ")]
_LAST = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over each `size` consecutive values; the result has the input's length less size - 1."""
    done, span = values, 1
    while span * 2 <= size:
        done, span = pick(done[:-span], done[span:]), span * 2
    rest = size - span
    return pick(done[:len(done) - rest], done[rest:]) if rest else done


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words of a slice: hash of the run that starts there, and whether it is an anchor;
    windows' first words, and the smallest run hash in each."""
    n = len(words.hashes)
    runs = np.full(n, _LAST)
    hashes, at = run_hashes(words, ANCHOR)
    runs[at] = hashes
    if n < WINDOW:
        return runs, np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = WINDOW - ANCHOR + 1
    least = _sliding(runs, width, np.minimum)[:n - WINDOW + 1]
    row = words.word_rows()
    whole = row[:n - WINDOW + 1] == row[WINDOW - 1:]
    shown = np.zeros(n + width - 1, np.uint64)
    shown[width - 1:width - 1 + len(least)] = np.where(whole, least, 0)
    is_anchor = _sliding(shown, width, np.maximum) == runs
    starts = np.flatnonzero(whole)
    return runs, is_anchor & (runs != _LAST), starts, least[starts]


def _column(values: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind)


class Common:
    """Hashes that one task has met several times within a slice, with the earliest place of each.

    It spares later slices from sending them again. It is small and starts anew when it is full: whatever it
    has forgotten is sent once more, which changes no result.
    """

    LIMIT = 1 << 15

    def __init__(self) -> None:
        self.hashes, self.doc_ids, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash is known, and its earliest place."""
        if not len(self.hashes):
            none = np.zeros(len(hashes), np.int64)
            return none.astype(bool), none, none
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, self.doc_ids[at], self.starts[at]

    def add(self, hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> None:
        if len(self.hashes) + len(hashes) <= self.LIMIT:
            hashes, doc_ids, starts = (np.concatenate(x) for x in ((self.hashes, hashes), (self.doc_ids, doc_ids), (self.starts, starts)))
        order = np.lexsort((starts, doc_ids, hashes))
        order = order[np.append(True, np.diff(hashes[order]) != 0)] if len(order) else order
        self.hashes, self.doc_ids, self.starts = hashes[order], doc_ids[order], starts[order]


def _sent(hashes: np.ndarray, doc_ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, common: Common, all_places: bool) -> pa.RecordBatch:
    """Rows of one slice for the index; see `_repeated`.

    What the task can tell by itself is settled here (`later`) and goes with its document. Only one place
    of a hash is sent to the block of the hash, so passages that very many texts share burden no block.
    """
    order = np.lexsort((keys, starts, doc_ids, hashes))
    again = np.zeros(len(order), bool)  # equal rows of the table have equal results: one is enough
    again[1:] = np.logical_and.reduce([x[order[1:]] == x[order[:-1]] for x in (hashes, keys, starts)])
    hashes, doc_ids, keys, starts = (x[order[~again]] for x in (hashes, doc_ids, keys, starts))
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    several = ~fresh | np.append(~fresh[1:], False)[:len(fresh)]
    known, known_doc, known_start = common.find(hashes)
    if all_places:
        settled = several | known
        told = np.flatnonzero(fresh & several & ~known)  # sent too, for places that other tasks have
        common.add(hashes[told], doc_ids[told], starts[told])
    else:
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(hashes)), 0))
        after = lambda doc, start: (doc_ids > doc) | ((doc_ids == doc) & (starts > start))
        settled = after(doc_ids[first], starts[first]) | (known & after(known_doc, known_start))
        least = np.flatnonzero(fresh & several & ~settled)
        common.add(hashes[least], doc_ids[least], starts[least])
        told = np.zeros(0, np.int64)
    blocks = np.where(settled, keys.view(np.uint64), hashes)
    return pa.RecordBatch.from_arrays(
        [_column(np.append(blocks, hashes[told])), pa.array(np.append(doc_ids, doc_ids[told])), pa.array(np.append(keys, keys[told])),
         pa.array(np.append(starts, starts[told]).astype(np.int32)), pa.array(np.append(settled, np.zeros(len(told), bool)))], _NAMES)


def _scan(batches: Iterator[pa.RecordBatch], all_places: bool) -> Iterator[pa.RecordBatch]:
    """Read a block in order of hash and place, and give out the places that `_repeated` wants."""
    held = None  # hash, doc_id, start, key of the first place of the last hash, and whether it was given out
    for batch in batches:
        hashes, doc_ids, keys, starts, later = (batch[c].to_numpy(zero_copy_only=False) for c in _NAMES)
        if not len(hashes):
            continue
        n = len(hashes)
        fresh = np.ones(n, bool)
        fresh[1:] = hashes[1:] != hashes[:-1]
        fresh[0] = held is None or held[0] != hashes[0]
        first = np.maximum.accumulate(np.where(fresh, np.arange(n), -1))
        known = first >= 0
        first_doc = np.where(known, doc_ids[first], held[1] if held else 0)
        first_start = np.where(known, starts[first], held[2] if held else 0)
        out = later | ~fresh if all_places else later | (~fresh & ((doc_ids != first_doc) | (starts != first_start)))
        more_keys, more_starts = [], []
        if all_places:  # the first place repeats too if another follows
            follows = np.append(~fresh[1:], False)
            out |= fresh & follows
            if not fresh[0] and not held[4]:
                more_keys, more_starts = [held[3]], [held[2]]
        last = first[-1]
        held = ((hashes[last], doc_ids[last], starts[last], keys[last], bool(out[last])) if last >= 0 else (*held[:4], True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(keys[out], np.array(more_keys, np.int64)), pa.int64()),
             pa.array(np.append(starts[out], np.array(more_starts, np.int32)), pa.int32())], ["key", "start"])


def _repeated(rows: DataFrame, all_places: bool) -> DataFrame:
    """Places (key, start) whose hash occurs earlier, or with `all_places` all places whose hash repeats."""
    ordered = rows.repartition("hash").sortWithinPartitions("hash", "doc_id", "start")
    return ordered.mapInArrow(lambda batches: _scan(batches, all_places), "key long, start int")


def _per_document(places: DataFrame) -> DataFrame:
    return places.groupBy("key").agg(F.collect_list("start").alias("places"))


def factors(starts: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Join the windows that start at `starts` into factors (first word, word after the last)."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + window).tolist(), strict=True))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with `places`: the first words of all windows that start earlier elsewhere.

    `places` is NULL where nothing repeats. A NULL text has no words; a NULL
    doc_id counts as the largest. Rows with the same doc_id count as one document, so equal
    rows do not repeat each other.
    """
    none = 2**63 - 1
    source = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts = source.repartition("key")  # both joins below need the same columns, so Spark deals the texts once

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Common()
        for batch in batches:
            orders, keys = batch["doc_id"].fill_null(none).to_numpy(), batch["key"].to_numpy()
            for words in word_slices(batch["text"]):
                runs, chosen, _, _ = anchors(words)
                at = np.flatnonzero(chosen)
                row = words.word_rows()[at]
                yield _sent(runs[at], orders[words.first + row], keys[words.first + row], at - words.bounds[row], common, True)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Common()
        for batch in batches:
            orders, keys, places = batch["doc_id"].fill_null(none).to_numpy(), batch["key"].to_numpy(), batch["places"]
            for words in word_slices(batch["text"]):
                runs, _, starts, least = anchors(words)
                part = places.slice(words.first, words.last - words.first)
                at = np.repeat(words.bounds[:-1], np.asarray(part.value_lengths().fill_null(0))) + np.asarray(part.flatten())
                marked = np.full(len(runs) + WINDOW, _LAST)
                marked[at] = runs[at]
                found = _sliding(marked, WINDOW - ANCHOR + 1, np.minimum)[starts] == least
                hashes, first = run_hashes(words, WINDOW)
                row = words.word_rows()[first[found]]
                yield _sent(hashes[found], orders[words.first + row], keys[words.first + row], first[found] - words.bounds[row], common, False)

    marked = texts.join(_per_document(_repeated(source.mapInArrow(find_anchors, _PLACES), True)), "key")
    windows = marked.select("doc_id", "text", "key", "places").mapInArrow(send_windows, _PLACES)
    return texts.join(_per_document(_repeated(windows, False)), "key", "left").select("doc_id", "text", "places")


KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string, factors array<struct<start:int,end:int>>"


def without_repeats(passages: DataFrame, keep_text: bool = True) -> DataFrame:
    """Cut the factors out of the result of `repeated_passages`; see KEPT.

    With `keep_text`, `kept` has the remaining words joined by one blank.
    """
    fields = [f.split()[0] for f in KEPT.split(", ")[:4]]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                rows = []
                data = words.data.tobytes()
                for i in range(words.last - words.first):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    places = batch["places"][words.first + i].values
                    found = factors(places.to_numpy()) if places is not None else []
                    stay = np.ones(b - a, bool)
                    for start, end in found:
                        stay[start:end] = False
                    at = a + np.flatnonzero(stay)
                    kept = b" ".join([data[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
                    rows.append((b - a, b - a - len(at), hashlib.sha256(kept).hexdigest(), found, kept.decode() if keep_text else None))
                n, removed, digest, found, kept = zip(*rows, strict=True)
                columns = [batch["doc_id"].slice(words.first, len(rows)), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest),
                           pa.array([[{"start": s, "end": e} for s, e in f] for f in found], spans)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.string())] * keep_text, [*fields, "factors"] + ["kept"] * keep_text)

    return passages.mapInArrow(cut, KEPT + ", kept string" * keep_text)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages that stand in earlier text are cut."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return without_repeats(found, keep_text=False).select("doc_id", "n_words", "n_removed", "kept_sha256")
