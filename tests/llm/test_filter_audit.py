"""The filter audit against filters that are really run one after another, on rows made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

from segmint.llm.filter_audit import COUNTS, filter_interactions, pattern_counts


def failing(rows: list[tuple]) -> dict[str, set[int]]:
    """For each filter, the rows that it would remove from the whole table."""
    fails = {name: set() for name in "ABCDE"}
    for i, (doc_id, text, _) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
               "E": any((b or "") == text and a is not None and (doc_id is None or a < doc_id) for a, b, _ in rows)}
        for name, fail in own.items():
            if fail:
                fails[name].add(i)
    return fails


def test_figures_equal_filters_run_in_every_order(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "É" * 30 + "ABC", "É" * 30 + "ABCD"]
    for _ in range(40):
        words = [rng.choice("abcXYZé") + str(rng.randint(0, 400)) for _ in range(rng.choice([5, 99, 100, 130]))]
        texts.append(" ".join(words + words[:rng.choice([0, 0, 40])]) + rng.choice(["", "", " #", "|"]))
    rows = [(i, rng.choice(texts), rng.choice(["de", "en", None])) for i in range(150)]
    rows += [rows[3], rows[3], (None, rows[5][1], "en"), (None, "only here", "fr"), (7, rows[9][1], "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 0), (4, 0, 1), (999, 1, 1)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, pattern string").repartition(5)
    rated = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = ({i for i, *values in labels if values[k] == 1} for k in (0, 1))

    fails = failing(rows)
    expected = {}
    for part in {r[2] or "" for r in rows}:
        whole = {i for i, r in enumerate(rows) if (r[2] or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(whole)
            for step, name in enumerate(order, 1):
                gone = left & fails[name]
                left = left - gone
                total[name] += len(gone)
                alone = whole & fails[name] - set().union(*(fails[x] for x in "ABCDE" if x != name))
                expected[part, order, step] = [len(left), len(gone), len(whole & fails[name]) - len(gone), len(alone),
                                               sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone)]
        for (p, order, step), figures in expected.items():
            if p == part:
                figures.append(total[order[step - 1]])
    found = filter_interactions(pattern_counts(documents, rated)).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in found} == expected and len(found) == len(expected)
    assert filter_interactions(pattern_counts(documents.limit(0), rated)).count() == 0
