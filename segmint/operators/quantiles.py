"""Exact quantiles by narrowing the range that holds them.

The exact q-quantile here is the smallest value v with at least q n of the n present values <= v, i.e.
the value of rank ceil(q n). Each pass cuts the range between two values into cells and counts the values of each
cell. The next range runs from the lowest to the highest value of the cell that has the rank, until these are
the same. Cells are even in the 64 bits of the doubles, which sort like the doubles themselves, so
at most seven passes are needed whatever the size and distribution of the data, and usually three or four. A task
passes on its counts alone, and no column is sorted or collected. The caller persists the input when it is
expensive to recompute.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 10  # of the number of a cell
_SIGN = np.uint64(1 << 63)


def ordered_keys(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the doubles; -0.0 counts as 0.0."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits & _SIGN, ~bits, bits | _SIGN)


def _count_cells(values: DataFrame, ranges: Sequence[tuple[str, float, float]]) -> dict[tuple[str, float, float], list[tuple[int, float, float]]]:
    """For each (column, lowest, highest value), the count, lowest and highest value of its cells, in their order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 1 << BITS
        totals = [(np.zeros(cells, np.int64), np.full(cells, np.inf), np.full(cells, -np.inf)) for _ in ranges]
        for batch in batches:
            columns = {c: batch[c].to_numpy(zero_copy_only=False).astype(float) + 0.0 for c in batch.schema.names}
            for (n, low, high), (column, lowest, highest) in zip(totals, ranges, strict=True):
                present = columns[column]
                here = np.sort(present[(present >= lowest) & (present <= highest)])
                start, end = ordered_keys(np.array([lowest, highest]))
                shift = max(0, int(end - start).bit_length() - BITS)
                cell = ((ordered_keys(here) - start) >> np.uint64(shift)).astype(np.int64)
                first = np.flatnonzero(np.diff(cell, prepend=-1))
                last = np.flatnonzero(np.diff(cell, append=cells))
                cell = cell[first]
                n[cell] += last - first + 1
                low[cell] = np.minimum(low[cell], here[first])
                high[cell] = np.maximum(high[cell], here[last])
        for i, (n, low, high) in enumerate(totals):
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), i, np.int32)), pa.array(some.astype(np.int32)), pa.array(n[some]), pa.array(low[some]), pa.array(high[some])],
                                             ["i", "cell", "n", "low", "high"])

    counted = values.select(*dict.fromkeys(c for c, _, _ in ranges)).mapInArrow(count, "i int, cell int, n long, low double, high double")
    rows = counted.groupBy("i", "cell").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).collect()
    found: dict[tuple[str, float, float], list[tuple[int, float, float]]] = {r: [] for r in ranges}
    for r in sorted(rows, key=lambda r: r["cell"]):
        found[ranges[r["i"]]].append((r["n"], r["low"], r["high"]))
    return found


def exact_quantiles(values: DataFrame, columns: Sequence[str], qs: Sequence[float],
                    known: dict[str, tuple[int, float, float]] | None = None) -> dict[tuple[str, float], float | None]:
    """Exact quantiles of double columns whose missing values are NULL; NULL for a column without values.

    `known` (number of present values, lowest and highest of each column) saves a pass when the caller has it.
    """
    if known is None:
        row = values.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.count, F.min, F.max)]).first()
        known = {c: (row[f"count_{c}"], row[f"min_{c}"], row[f"max_{c}"]) for c in columns}
    # For each quantile, its rank among the values of its range, and the range.
    state = {(c, q): (max(1, math.ceil(Fraction(q).limit_denominator(1_000_000) * int(known[c][0]))), known[c][1] + 0.0, known[c][2] + 0.0)
             for c in columns for q in qs if known[c][0]}
    while ranges := list(dict.fromkeys((c, low, high) for (c, _), (_, low, high) in state.items() if low < high)):
        found = _count_cells(values, ranges)
        for (c, q), (rank, *ends) in state.items():
            for n, low, high in found.get((c, *ends), []):
                if rank <= n:
                    state[c, q] = rank, low, high
                    break
                rank -= n
    return {(c, q): state[c, q][1] if (c, q) in state else None for c in columns for q in qs}
