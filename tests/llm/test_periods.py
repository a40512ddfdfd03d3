"""Periodic runs against every period tried by brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from segmint.llm.periods import find_runs, run_digests, without_runs
from segmint.llm.words import word_slices


def every_run(words: list[str], least: int, times: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, times * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least,times", [(24, 3), (6, 3), (1, 4)])
def test_runs_equal_those_of_all_periods(least, times):
    rng = random.Random(least)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 700:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [[], ["a"], ["x"] * 300, list(fibonacci[-1]), ["ab"[i.bit_count() % 2] for i in range(900)], ["long", "line"] * 9000]
    for _ in range(400):
        words = rng.choices("abc"[:rng.randint(1, 3)] if rng.random() < 0.5 else "abcdefghijklmnop", k=rng.randint(0, 100))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 20)
            words[at:at] = words[at:at + period] * rng.randint(2, 9)
        texts.append(words)
    found = []
    for part in word_slices(pa.array([" ".join(words) for words in texts])):
        rows = [[] for _ in range(part.last - part.first)]
        for row, *run in find_runs(part, least, times).tolist():
            rows[row].append(tuple(run))
        found += rows
    short = [i for i, words in enumerate(texts) if len(words) < 2000]
    assert [found[i] for i in short] == [every_run(texts[i], least, times) for i in short]
    assert found[5] == [(0, 18000, 2)]


def test_one_period_stays_and_other_columns_are_kept(spark):
    line = "read the terms first"
    rows = [(1, f"start {line}\n" + f"{line}\n" * 7 + "end", "kept"), (2, None, None), (2, "", "x"), (None, " \t", "y"), (3, "a " * 40 + "b " * 50, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumnRenamed("runs", "first")
    found = without_runs(table).collect()
    assert [(r.doc_id, r.first, [tuple(x) for x in r.runs], r.collapsed) for r in found] == [
        (1, "kept", [(1, 32, 4)], f"start {line} end"), (2, None, [], ""), (2, "x", [], ""), (None, "y", [], ""), (3, "z", [(0, 40, 1), (40, 50, 1)], "a b")]
    digests = run_digests(without_runs(table)).collect()
    assert [tuple(r[1:6]) for r in digests] == [(1, 1, 32, 4, 8000), *[(0, None, None, None, None)] * 3, (2, 40, 50, 1, 50000)]
    assert without_runs(table.limit(0)).count() == 0
