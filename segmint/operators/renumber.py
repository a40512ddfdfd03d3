"""Cluster numbers that stay the same from one fit to the next.

A fit numbers its clusters by its starting centres, so the same segment gets another number next month.
`kept_numbers` renumbers them so that as many subscribers as possible keep the number they had.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint import spec


def best_matching(gains: Sequence[Sequence[int]]) -> list[int]:
    """For each row of `gains` a column of its own, so that the sum of the chosen gains is largest.

    There are at least as many columns as rows. Of equally good choices, the one with the lowest column
    for row 0, then for row 1, and so on. Rows are placed one by one: a new row may push others to
    another column, along the cheapest chain of moves that ends at a free one.
    """
    rows, columns = len(gains), len(gains[0]) if gains else 0
    # Whole numbers of any size: the gain first, then the columns as digits.
    cost = [[-g * columns**rows + j * columns**(rows - 1 - i) for j, g in enumerate(row)] for i, row in enumerate(gains)]
    owner: dict[int, int] = {}
    for row in range(rows):
        least, before = list(cost[row]), [None] * columns
        changed = True
        while changed:
            changed = False
            for j, moved in owner.items():
                for t in range(columns):
                    total = least[j] - cost[moved][j] + cost[moved][t]
                    if total < least[t]:
                        least[t], before[t], changed = total, j, True
        at = min((j for j in range(columns) if j not in owner), key=least.__getitem__)
        while before[at] is not None:
            owner[at] = owner[before[at]]
            at = before[at]
        owner[at] = row
    return sorted(owner, key=owner.__getitem__)


def kept_numbers(labelled: DataFrame, previous: DataFrame, sizes: Mapping[str, int], key: str = spec.KEY) -> dict[str, list[int]]:
    """For each label column of `sizes`, the number that each new label 0 to size - 1 takes.

    `previous` has one row per key with the same label columns. A key keeps its number if one of its rows
    does, and counts once. Keys without an earlier number from 0 to size - 1 do not count.
    Every key is reduced to its distinct labels before the join, so a key with very many rows costs no more.
    """
    labels = list(sizes)
    new = labelled.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.collect_set(c).alias(c) for c in labels])
    old = previous.select(key, *[F.col(c).alias(f"old_{i}") for i, c in enumerate(labels)])

    def pairs(i: int) -> Column:
        return F.transform(labels[i], lambda n: F.struct(F.lit(i).alias("column"), n.alias("new"), F.col(f"old_{i}").alias("old")))

    limits = F.element_at(F.array(*[F.lit(n) for n in sizes.values()]), F.col("column") + 1)
    counts = (new.join(old, key).select(F.inline(F.flatten(F.array(*map(pairs, range(len(labels))))))).where((F.col("old") >= 0) & (F.col("old") < limits))
              .groupBy("column", "new", "old").count().collect())  # at most size x size rows for each column
    gains = [[[0] * n for _ in range(n)] for n in sizes.values()]
    for r in counts:
        gains[r["column"]][r["new"]][r["old"]] = r["count"]
    return {c: best_matching(g) for c, g in zip(labels, gains, strict=True)}


def renumbered(label: str, numbers: Sequence[int]) -> Column:
    """The label column under its new numbers."""
    return F.element_at(F.array(*[F.lit(n) for n in numbers]), F.col(label) + 1).alias(label)
