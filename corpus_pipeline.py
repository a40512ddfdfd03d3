"""From raw documents to training tokens.

Each stage works on all documents that the one before it kept. Its result is
written to the cluster's shared folder and read again, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.bpe import encode_texts
from segmint.llm.decontaminate import without_leaks
from segmint.llm.jaccard import one_of_each
from segmint.llm.pii import mask_spans, personal_spans, train_span_model
from segmint.llm.quality import train_scorer, with_quality
from segmint.llm.storage import free_name, stored
from segmint.sources.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    scorer = train_scorer(docs, read_table(spark, sf_dir, "labels"))
    rejected = free_name(docs, "rejected")
    scored = with_quality(docs, scorer, badness=free_name(docs, "badness"), rejected=rejected)
    return scored.where(~F.col(rejected)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each family of near duplicates."""
    return one_of_each(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of e-mail addresses, phone numbers, cards and the like."""
    spans = free_name(docs, "spans")
    found = personal_spans(docs, train_span_model(docs), output=spans)
    masked = found.withColumn("text", mask_spans(F.col("text"), F.col(spans)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text")).drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
