"""Checked personal data against plain patterns, on random texts made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from segmint.llm import pii


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def _expected(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, check) in checks.items() for m in re.finditer(pattern, text) if check(m.group())]


def test_checked_spans_are_those_of_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a", "Z9", "@", "@b.cd", ".", "-", " ", "  ", "+", "+4", "(", ")", "0", "12", "255", "256", "1.2.3.4", "10.0.0.", "%", "_", "é", "😀", "٣", "\n",
             "4111 1111 1111 1111", "4111-1111-1111-111", "5500005555555559", "+1 555 123 4567", "x@y.example.org", "00000000", ","]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(6000)] + ["1" * 5000, "a." * 3000 + "@b.c", "+1" + " 2" * 3000, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    checked = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS) & s["form"])
    rows = pii.personal_spans(table, pii.fit_span_model([])).select("doc_id", checked.alias("spans")).collect()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}
    wrong = [t for i, t in enumerate(texts) if found[i] != _expected(t or "")]
    assert len(found) == len(texts) and not wrong
    assert {kind for spans in found.values() for kind, _, _ in spans} == set(pii.BASE_KINDS)
