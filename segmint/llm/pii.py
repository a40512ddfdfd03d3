"""Find personal data by weak supervision, in DataFrame functions alone.

Patterns propose spans: e-mail and IP addresses, payment cards, phone numbers, and
long mixed strings that may be secrets. Three labelers vote on each span:

* form: it passes the check of its kind (card check digit, address parts up to 255, ...);
* word: a word list for the kind has a word shortly before it ("password", "phone", ...);
* setting: it stands alone between blanks, quotes or signs such as `=`.

Expectation-maximisation over the counts of vote patterns estimates how reliable each
labeler is and how likely each pattern is personal data. Those likelihoods train
a small logistic model on votes, kind and length. Spans that pass their kind's check are always
kept; the model decides about the others.

Counts cover all texts. Only the count table, with at most 160 rows, reaches the
driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
#: Possessive forms and conditions on the first character keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{16,}+",
}
#: A text without this has no span of the kind.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}",
         "phone": r"\+[0-9]", "secret": r"(?<![0-9A-Za-z])(?=[A-Za-z]*+[0-9])[0-9A-Za-z]{16}"}
WORDS = {
    "email": r"mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|visa|master|amex|pay",
    "phone": r"phone|tel|call|mobile|fax", "secret": r"password|passwd|pwd|secret|token|key|credential|auth",
}
BYTE = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])$"
VOTERS = ("form", "word", "setting")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _form(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(BYTE))
    if kind == "card":
        return F.when(count.between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return count.between(8, 15)
    if kind == "secret":
        return count * 4 >= F.length(value)
    return F.lit(True)


SPAN = "array<struct<kind:string,start:bigint,end:bigint,form:boolean,word:boolean,setting:boolean,size:int>>"


def _spans_of(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern, leftmost first, with their places (code points) and votes."""
    pattern = PATTERNS[kind]
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(gaps.alias("before"), matches.alias("value"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("after"))

    def step(state: Column, part: Column) -> Column:
        before, value, after = part["before"], part["value"], part["after"]
        start = state["at"] + F.length(before)
        end = start + F.length(value)
        lead = F.lower(F.right(before, F.lit(24)))
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), _form(kind, value).alias("form"),
            lead.rlike(WORDS[kind]).alias("word"),
            (lead.rlike(r"(?:^|[\s\"'=:(<\[])$") & after.rlike(r"^(?:$|[\s\"',.;:)>\]])")).alias("setting"),
            F.least(F.length(value) / 8, F.lit(3)).cast("int").alias("size"))
        return F.struct(end.alias("at"), F.when(value.isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    none = F.from_json(F.lit("[]"), SPAN)
    first = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    found = F.aggregate(parts, first, step, lambda state: state["spans"])
    return F.when(text.rlike(HINTS[kind]), found).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """Spans of all kinds with their votes, by kind and then by start; a NULL text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_spans_of(text, kind) for kind in KINDS))


@dataclass
class SpanModel:
    """Reliabilities of the labelers and the weights of the span classifier."""

    share: float
    hits: dict[str, float]  # how often a labeler votes for personal data that is there
    alarms: dict[str, float]  # how often it votes for what is none
    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Whether a span is personal data: it passes its check, or the model says so."""
        score = F.lit(self.weights["bias"])
        for voter in VOTERS:
            score += F.when(span[voter], self.weights[voter]).otherwise(0.0)
        for kind in KINDS:
            score += F.when(span["kind"] == kind, self.weights[kind]).otherwise(0.0)
        base = span["kind"].isin(*BASE_KINDS) & span["form"]
        return base | (score + span["size"] * self.weights["size"] > 0)


def fit_span_model(cells: list[dict], rounds: int = 60) -> SpanModel:
    """Estimate the labelers' reliabilities from counts of vote patterns, then fit the classifier.

    `cells` have kind, size, the three votes and n. Without any, only spans that pass their check count.
    """
    share, hits, alarms = 0.5, dict.fromkeys(VOTERS, 0.8), dict.fromkeys(VOTERS, 0.2)
    chance = [0.5] * len(cells)
    total = sum(c["n"] for c in cells)
    for _ in range(rounds if cells else 0):
        for i, c in enumerate(cells):
            yes, no = share, 1 - share
            for v in VOTERS:
                yes *= hits[v] if c[v] else 1 - hits[v]
                no *= alarms[v] if c[v] else 1 - alarms[v]
            chance[i] = yes / (yes + no)
        there = sum(p * c["n"] for p, c in zip(chance, cells, strict=True))
        share = min(0.99, max(0.01, there / total))
        for v in VOTERS:
            agreed = sum(p * c["n"] for p, c in zip(chance, cells, strict=True) if c[v])
            voted = sum(c["n"] for c in cells if c[v])
            hits[v] = (agreed + 1) / (there + 2)
            alarms[v] = (voted - agreed + 1) / (total - there + 2)
    names = ("bias", *VOTERS, *KINDS, "size")
    weights = dict.fromkeys(names, 0.0) | {"bias": 0.0 if cells else -1.0}
    rows = [({"bias": 1.0, c["kind"]: 1.0, "size": c["size"] / 3} | {v: float(c[v]) for v in VOTERS}, p, c["n"] / total)
            for c, p in zip(cells, chance, strict=True)]
    for _ in range(400):
        slope = dict.fromkeys(names, 0.0)
        for features, p, n in rows:
            at = sum(weights[k] * x for k, x in features.items())
            error = p - 1 / (1 + math.exp(-max(-30.0, min(30.0, at))))
            for k, x in features.items():
                slope[k] += n * error * x
        for k in names:
            weights[k] += 2.0 * (slope[k] - 1e-4 * weights[k])
    return SpanModel(share, hits, alarms, weights | {"size": weights["size"] / 3})


def train_span_model(texts: DataFrame, column: str = "text") -> SpanModel:
    """Fit the model on the votes over all spans of a text column."""
    spans = texts.select(F.explode(candidate_spans(F.col(column))).alias("s")).select("s.*")
    counts = spans.groupBy("kind", "size", *VOTERS).agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "size", *VOTERS)
    return fit_span_model([row.asDict() for row in counts.collect()])


def personal_spans(texts: DataFrame, model: SpanModel, column: str = "text", output: str = "spans") -> DataFrame:
    """Add the accepted spans (kind, start, end, ...) of every text, by kind and start."""
    return texts.withColumn(output, F.filter(candidate_spans(F.col(column)), model.accepts))


def mask_spans(text: Column, spans: Column) -> Column:
    """Put the kind in brackets in place of every span.

    Overlapping spans are masked as one, up to the furthest end, with the kind of the first; of
    those that start together, the longest is the first.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (-s["end"]).alias("back"), s["end"], s["kind"])))

    def step(state: Column, s: Column) -> Column:
        size = F.greatest(s["start"] - state["at"], F.lit(0)).cast("int")
        gap = F.substring(text, (state["at"] + 1).cast("int"), size)
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["done"].alias("done"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["done"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("done")))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(ordered, first, step, lambda state: F.concat(
        state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the checked spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_spans(documents, train_span_model(documents)).select("doc_id", "spans")
    checked = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS) & s["form"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("checked", checked).select(
        "doc_id", *(count(k) for k in BASE_KINDS), F.sha2(listed(F.col("checked")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
