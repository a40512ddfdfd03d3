"""The signature forest against all pairs, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from segmint.llm import minhash_forest as forest


def groups_of_all_pairs(rows: list[tuple]) -> list[tuple]:
    """(doc_id, number of shingles, smallest doc_id of the group) with every pair of sets compared."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append(frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        if doc_id is not None:
            smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return [(r[0], len(s), smallest.get(g)) for r, s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize("region,cluster", [(1024, 2_000_000), (12, 2_000_000), (12, 1500)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, region, cluster):
    monkeypatch.setattr(forest, "REGION", region)  # so that regions get deeper prefixes
    monkeypatch.setattr(forest, "CLUSTER", cluster)  # so that clusters are cut
    rng = random.Random(11)
    name = lambda: "".join(rng.choices("abcdefgh", k=4))
    notice = [name() for _ in range(40)]
    rows = [(None, "no id"), (900, None), (901, ""), (902, " \n "), (903, "One"), (904, "one"), (905, "x " * 3000), (906, "one two"), (907, "one two three")]
    for i in range(60):  # near copies around the threshold, and texts that share a notice
        base = [name() for _ in range(rng.choice([30, 60, 120]))]
        for j in range(rng.choice([1, 2, 5, 20])):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 4])):
                words[rng.randrange(len(words))] = name()
            rows.append((1000 - len(rows) if i % 2 else len(rows), " ".join(words + notice * (i % 3 == 0))))
    rows += [rows[40], rows[40], (rows[41][0], rows[60][1]), (None, rows[61][1]), (None, "alone but long enough"), (None, "alone but long enough")]
    table = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, key long, signature string").repartition(3)
    found = forest.near_duplicate_groups(table).collect()
    expected = groups_of_all_pairs(rows)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert forest.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_often_as_sets_do():
    rng = np.random.default_rng(6)
    common, own = rng.integers(0, 2**64, (300, 85), dtype=np.uint64), rng.integers(0, 2**64, (2, 300, 15), dtype=np.uint64)
    one, other = (forest.signatures(np.concatenate([common, part[:, :n]], axis=1).ravel(), np.arange(301) * (85 + n)) for part, n in zip(own, (15, 0)))
    assert abs((one == other).mean() - 0.85) < 0.01
