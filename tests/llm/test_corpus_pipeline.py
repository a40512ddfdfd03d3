"""The whole corpus pipeline on documents made up for the test, with columns named like working columns."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from segmint.llm.bpe import decode_ids

EXTRA = ("_id", "_key", "_spans", "rejected", "badness", "row_id", "spans", "text_key", "key")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the tables of a corpus and gives their folder."""
    def write(documents: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
        rows = [(*d, "en", "web", len(d[1] or ""), *[f"{c} {d[0]}" for c in EXTRA]) for d in documents]
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_path, "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
        return str(tmp_path)
    return write


def test_stages_take_out_what_they_should(spark, folder):
    rng = random.Random(2)
    name = lambda: "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
    vocabulary = [name() for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    clean = [(i, prose(120)) for i in range(60)]
    junk = [(100 + i, "buy now " * 60) for i in range(40)]
    question = prose(40)
    copies = [(200, clean[5][1] + " end"), (201, clean[5][1])]
    leaks = [(300, prose(50) + " " + question + " " + prose(50))]
    private = [(400, prose(80) + " write to someone@example.org " + prose(20))]  # an invented address
    empty = [(500, None), (501, "")]
    labels = [(i, 1, 0) for i, _ in clean[:40]] + [(i, 0, 0) for i, _ in junk[:30]]
    data_dir = folder(clean + junk + copies + leaks + private + empty, labels, [(1, question), (2, None)])

    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in docs.collect()}
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir), "test-stage")
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
        assert all(r[c] == before[r.doc_id][c] for r in docs.collect() for c in EXTRA), name
    tokens = corpus_pipeline.run(spark, data_dir)
    texts = {r.doc_id: r.decoded for r in decode_ids(tokens).collect()}
    assert set(texts) == {i for i, _ in clean} | {400}
    assert texts[0] == clean[0][1] and "someone@" not in texts[400] and "[EMAIL]" in texts[400]


def test_empty_tables_give_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).count() == 0
