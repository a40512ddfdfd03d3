"""What each of five text filters removes, in every order in which they can run.

Five filters give each document one of 32 patterns of pass and fail. Documents are counted by part and
pattern, so that 32 numbers hold all that any order can do. As a tensor with one
axis of length two for each filter, a step's figures are contractions: filters that ran earlier
select "pass" on their axes, the step's own filter selects "pass" or "fail", and the rest take all.

Equal texts fail alike in all filters but the one for copies. For that one, the smallest doc_id of each text is
found by an aggregate and matched by text and doc_id together, so that no task gets all copies of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.storage import stored
from segmint.llm.words import word_slices
from segmint.sources.tables import read_table

FILTERS = "ABCDE"
SHORT = 100  # words
VARIED = 80  # percent of the words
CAPITAL = 10  # percent of the characters
SYMBOLS = b"#$%&*|"
SELECT = {"pass": np.array([1, 0]), "fail": np.array([0, 1]), "all": np.array([1, 1])}
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_failures(column: pa.Array) -> np.ndarray:
    """For each text, a number whose bits 0 to 3 say which of the filters A to D it fails."""
    found = [np.zeros(0, np.int32)]
    for words in word_slices(column):
        rows = words.last - words.first
        row = words.word_rows()
        count = np.diff(words.bounds)
        order = np.lexsort((words.hashes, row))
        fresh = np.ones(len(row), bool)
        fresh[1:] = (words.hashes[order[1:]] != words.hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
        distinct = np.bincount(row[fresh], minlength=rows)  # `row` is sorted, so the order leaves it as it is
        sums = np.zeros((3, len(words.data) + 1), np.int64)
        for total, flag in zip(sums, ((words.data & 0xC0) != 0x80, (words.data >= 65) & (words.data <= 90), np.isin(words.data, list(SYMBOLS))), strict=True):
            np.cumsum(flag, out=total[1:])
        points, capitals, symbols = sums[:, words.offsets[1:]] - sums[:, words.offsets[:-1]]
        fails = (count < SHORT, 100 * distinct < VARIED * count, 100 * capitals > CAPITAL * points, symbols > 0)
        found.append(sum(f.astype(np.int32) << i for i, f in enumerate(fails)))
    return np.concatenate(found)


def pattern_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (part, pattern, documents, good, toxic), where the bits of `pattern` say which filters fail.

    A NULL text counts as empty and a NULL `lang` as the part "". Rows with the same text and doc_id are no copies
    of each other, and NULL is the largest doc_id. A document is good or toxic if any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    source = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.sha2(text, 256).alias("digest"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["digest"], pa.array(text_failures(batch["text"]))],
                                             ["doc_id", "part", "digest", "pattern"])

    judged = stored(source.mapInArrow(judge, "doc_id long, part string, digest string, pattern int"), "filter-failures")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "text_digest")
    original = (F.col("digest") == F.col("text_digest")) & F.col("doc_id").eqNullSafe(F.col("first"))
    copies = judged.join(first, original, "left").withColumn("pattern", F.col("pattern") + F.when(F.col("text_digest").isNull(), 16).otherwise(0))
    rated = labels.where("quality = 1 or toxic = 1").groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    return (copies.join(rated, "doc_id", "left").groupBy("part", "pattern")
            .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


def audit_orders(counts: np.ndarray) -> list[tuple]:
    """All steps of all orders for counts[documents, good, toxic][32 patterns]: (order, step, figures as in COUNTS)."""
    tensor = counts.reshape(3, 2, 2, 2, 2, 2).transpose(0, 5, 4, 3, 2, 1)  # bit 0, filter A, is the first axis

    def contract(chosen: list[str]) -> np.ndarray:
        return np.einsum("nabcde,a,b,c,d,e->n", tensor, *(SELECT[c] for c in chosen))

    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(range(5)):
        for step, own in enumerate(order):
            earlier = ["pass" if i in order[:step] else "all" for i in range(5)]
            kept, removed = (contract([c if i == own else earlier[i] for i in range(5)]) for c in ("pass", "fail"))
            failing = contract(["fail" if i == own else "all" for i in range(5)])
            alone = contract(["fail" if i == own else "pass" for i in range(5)])
            shares[FILTERS[own]] += int(removed[0])
            rows.append(("".join(FILTERS[i] for i in order), step + 1, kept[0], removed[0], failing[0] - removed[0], alone[0], removed[1], removed[2]))
    return [(*row, shares[row[0][row[1] - 1]]) for row in rows]


def filter_interactions(counts: DataFrame) -> DataFrame:
    """Every step of every order of the filters, for each part of `pattern_counts`; see AUDIT.

    kept: documents left after the step; removed: those it takes out; redundant: those that fail its filter but
    were gone before; unique_fails: those that fail no other; good_lost and toxic_lost: removed ones with that
    label; shapley: documents that the step's filter removes, summed over all orders.
    """
    def audit(part: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((3, 32), np.int64)
        cells[:, part["pattern"]] = part[["documents", "good", "toxic"]].to_numpy().T
        rows = pd.DataFrame(audit_orders(cells), columns=["filter_order", "step", *COUNTS])
        rows.insert(0, "part", part["part"].iloc[0])
        return rows

    return counts.groupBy("part").applyInPandas(audit, AUDIT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the filters overlap on all documents, for each language."""
    return filter_interactions(pattern_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
