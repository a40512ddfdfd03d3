"""Document quality: weak labels from several heuristics train a hashed linear scorer.

Overlapping labelers each call some documents bad: shouting, sprinkled signs,
repetition, insults, and the ratings in a table of labels. None is fully reliable.
Repetition means few different words in each stretch of a text, or that more than half of its runs
of five words repeat an earlier one. A longer text is held to the same measure as a short one.
Expectation-maximisation estimates how often each fires on good and on bad documents, and
with that how likely each document is bad. A linear scorer over hashed words and word
beginnings learns these likelihoods, so it also knows the words that the heuristics don't.

The scorer is fitted on a sample of at most SAMPLE rated documents, taken by a hash of
their id. It then scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.storage import extended
from segmint.llm.words import Words, mix, run_hashes, word_slices
from segmint.sources.tables import read_table

SAMPLE = 10_000
BUCKETS = 1 << 18
LEAST_EXCESS = 5.0  # standard deviations by which a feature must prefer bad or good documents
STEM_BYTES = 5
STRETCH = 2000  # words; the share of different words falls with length, so longer texts are measured piece by piece
RUN = 5
SIGNS = b"*#$%&!|"
INSULTS = ("idiot", "moron", "clown", "pathetic", "worthless", "stupid", "loser")
LABELERS = ("rating", "shouting", "signs", "repetition", "insults")
_insults = next(word_slices(pa.array([" ".join(INSULTS)]))).hashes


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _different(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """How many different hashes each of `count` rows has."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return np.bincount(rows[fresh], minlength=count)


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, bucket) of a slice, each once: its words and their first bytes."""
    stems = np.minimum(words.ends - words.starts, STEM_BYTES)
    codes = np.zeros(len(words.starts), np.uint64)
    for i in range(STEM_BYTES):
        at = np.minimum(words.starts + i, max(0, len(words.data) - 1))
        codes = codes * np.uint64(257) + np.where(i < stems, words.data[at].astype(np.uint64) + np.uint64(1), np.uint64(0))
    half = np.uint64(BUCKETS // 2)
    buckets = np.concatenate([words.hashes % half, mix(codes + np.uint64(7)) % half + half]).astype(np.int64)
    pairs = np.unique(np.tile(words.word_rows(), 2) * BUCKETS + buckets)
    return pairs // BUCKETS, pairs % BUCKETS


def fired(words: Words) -> np.ndarray:
    """For each row of a slice , which heuristics call it bad; see LABELERS."""
    rows = words.last - words.first
    count = np.maximum(1, np.diff(words.bounds))
    data = words.data
    per_word = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([words.starts, words.ends])], axis=0)[0] if len(words.starts) else np.zeros(0)
    capital = ((data >= 65) & (data <= 90)) | (np.append(False, data[:-1] == 0xC3)[:len(data)] & (data >= 0x80) & (data <= 0x9E))
    shouted = per_word(capital) >= 2
    signed = per_word(np.isin(data, np.frombuffer(SIGNS, np.uint8))) >= 1
    row = words.word_rows()
    stretch = (np.arange(len(row)) - words.bounds[row]) // STRETCH
    distinct = _different(words.hashes + stretch.astype(np.uint64), row, rows)
    runs, at = run_hashes(words, RUN)
    repeated = (distinct < 0.35 * count) | (_different(runs, row[at], rows) < 0.5 * (count - RUN + 1))
    return np.stack([_sums(shouted, words.bounds) > 0.2 * count, _sums(signed, words.bounds) > 0.2 * count,
                     repeated & (count >= 20),
                     _sums(np.isin(words.hashes, _insults), words.bounds) > 0], axis=1)


def weak_labels(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How likely each row is bad, and each labeler's rates of firing on bad and on good rows."""
    share, rates = 0.2, np.array([[0.6] * votes.shape[1], [0.05] * votes.shape[1]])
    bad = np.full(len(votes), share)
    for _ in range(rounds if len(votes) else 0):
        odds = [np.log(p) + votes @ np.log(r) + (1 - votes) @ np.log(1 - r) for p, r in ((share, rates[0]), (1 - share, rates[1]))]
        bad = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -50, 50)))
        share = np.clip(bad.mean(), 0.001, 0.999)
        rates = np.stack([(w @ votes + 0.5) / (w.sum() + 1) for w in (bad, 1 - bad)])
    return bad, rates


@dataclass
class Scorer:
    """Weights of hashed features; most are zero."""

    bias: float
    weights: np.ndarray
    votes: np.ndarray  # weights of the heuristics

    def score(self, rows: np.ndarray, buckets: np.ndarray, votes: np.ndarray) -> np.ndarray:
        at = self.bias + votes @ self.votes + np.bincount(rows, self.weights[buckets], minlength=len(votes))
        return 1 / (1 + np.exp(-np.clip(at, -50, 50)))


def fit_scorer(rows: np.ndarray, buckets: np.ndarray, votes: np.ndarray, bad: np.ndarray) -> Scorer:
    """Logistic regression on the features that clearly prefer bad or good rows."""
    n = len(bad)
    scorer = Scorer(-2.0, np.zeros(BUCKETS), np.ones(votes.shape[1]))
    if not n:
        return scorer
    share = bad.mean()
    seen = np.bincount(buckets, minlength=BUCKETS)
    excess = np.bincount(buckets, bad[rows], minlength=BUCKETS) - share * seen
    chosen = np.abs(excess) > LEAST_EXCESS * np.sqrt(np.maximum(1, seen) * share * (1 - share) + 1)
    keep = chosen[buckets]
    rows, buckets = rows[keep], buckets[keep]
    speed, speed_votes = np.full(BUCKETS, 1e-6), np.full(votes.shape[1] + 1, 1e-6)
    for _ in range(200):
        error = bad - scorer.score(rows, buckets, votes)
        slope = np.bincount(buckets, error[rows], minlength=BUCKETS) - 0.5 * scorer.weights
        speed += slope**2
        scorer.weights += 0.3 * slope / np.sqrt(speed)
        slope = np.append(error @ votes - 0.5 * scorer.votes, error.sum())
        speed_votes += slope**2
        step = 0.3 * slope / np.sqrt(speed_votes)
        scorer.votes, scorer.bias = scorer.votes + step[:-1], scorer.bias + step[-1]
    scorer.weights = scorer.weights * chosen
    return scorer


def train_scorer(documents: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> Scorer:
    """Fit on at most `sample` rated documents; `ratings` has doc_id, quality and toxic (0 or 1, NULL: unknown)."""
    poor = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    rated = (ratings.where("doc_id is not null").groupBy("doc_id").agg(F.max(poor).alias("rating"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                rows, buckets = features(words)
                bounds = np.searchsorted(rows, np.arange(words.last - words.first + 1))
                votes = fired(words)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(words.first, len(votes)), batch["rating"].slice(words.first, len(votes)),
                     pa.array([v.tobytes() for v in votes], pa.binary()),
                     pa.array([buckets[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
                    ["doc_id", "rating", "votes", "buckets"])

    table = (documents.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
             .mapInArrow(describe, "doc_id long, rating boolean, votes binary, buckets binary").toArrow().sort_by("doc_id"))
    votes = np.array([[r, *np.frombuffer(v, bool)] for r, v in zip(table["rating"].to_pylist(), table["votes"].to_pylist(), strict=True)], float).reshape(-1, len(LABELERS))
    lists = [np.frombuffer(b, np.int32) for b in table["buckets"].to_pylist()]
    bad, _ = weak_labels(votes)
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return fit_scorer(rows, np.concatenate([*lists, np.zeros(0, np.int32)]), votes[:, 1:], bad)


def with_quality(documents: DataFrame, scorer: Scorer, threshold: float = 0.5, badness: str = "badness", rejected: str = "rejected") -> DataFrame:
    """Add `badness` (0 to 1) and `rejected` to every document; one without words is rejected.

    Columns of these names are replaced; others can be given.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch["text"]):
                part = batch.slice(words.first, words.last - words.first)
                bad = scorer.score(*features(words), fired(words).astype(float))
                bad[np.diff(words.bounds) == 0] = 1.0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(bad), pa.array(bad >= threshold)], [*part.schema.names, badness, rejected])

    kept = documents.drop(badness, rejected)
    return kept.mapInArrow(score, extended(kept, **{badness: "double", rejected: "boolean"}))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is junk or toxic, and whether it should go."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(documents, train_scorer(documents, read_table(spark, data_dir, "labels"))).select("doc_id", "badness", "rejected")
