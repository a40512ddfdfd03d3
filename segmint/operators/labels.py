"""Stored segment labels: the current label row per subscriber, and attaching labels to rows.

Keys are skewed: one pooled account can hold a large share of the rows. Latest-row
selection is an aggregate (map-side combine shrinks a hot key to one row per
task); joins on the key split hot keys off and broadcast only their rows, whose
number is bounded by the hot-key threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from segmint import spec

# A key is hot when it holds at least this share of a join's probe side. At most
# 1 / share keys can qualify, which bounds what is broadcast for them.
HOT_KEY_SHARE = 0.01


def current_labels(labels: DataFrame, key: str = spec.KEY, time_col: str = "labelled_at",
                   label_cols: Sequence[str] = spec.LABELS) -> DataFrame:
    """One row per key: the latest `time_col`; ties go to the smallest labels, NULL last.

    Computed as a max over a struct whose fields encode the order, so every task
    reduces a key to one candidate before the shuffle.
    """
    order = [F.col(time_col).alias("t")]
    for i, c in enumerate(label_cols):
        # Larger is better in the struct: non-NULL before NULL, then smaller labels.
        order += [F.col(c).isNotNull().alias(f"has{i}"), (-F.col(c).cast("long")).alias(f"neg{i}")]
    best = F.max(F.struct(*order, *[F.col(c).alias(c) for c in label_cols])).alias("best")
    return (labels.where(F.col(key).isNotNull())
            .groupBy(key).agg(best)
            .select(key, F.col("best.t").alias(time_col), *[F.col(f"best.{c}").alias(c) for c in label_cols]))


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding at least `share` of the rows (at most 1 / share of them); NULL counts as a key.

    The number of rows is summed from the counts as they pass, so the rows are read once.
    """
    seen = Observation()
    counts = df.groupBy(key).count().observe(seen, F.sum("count").alias("rows"))
    most = counts.orderBy(F.desc("count")).limit(math.ceil(1 / share)).collect()
    return [r[key] for r in most if r["count"] >= seen.get["rows"] * share]


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                   share: float = HOT_KEY_SHARE) -> DataFrame:
    """Equi-join on `key` that keeps hot keys of `big` out of the shuffle.

    `small` must hold at most one row per key. Rows of `big` with a hot key are
    joined against a broadcast of `small`'s rows for those keys (at most
    1 / share rows); all other rows take the ordinary shuffle join, with
    adaptive skew handling as a second line of defence. Rows without a key match
    nothing: they drop out early or, if they are many, stay out of the shuffle too.
    """
    if how not in ("inner", "left", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    if how in ("inner", "left_semi"):
        big = big.where(F.col(key).isNotNull())
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isNotNull() & F.col(key).isin([k for k in hot if k is not None])
    if None in hot:
        is_hot = is_hot | F.col(key).isNull()
    return (big.where(is_hot).join(F.broadcast(small.where(is_hot)), key, how)
            .unionByName(big.where(~is_hot).join(small.where(~is_hot), key, how)))


def attach_labels(rows: DataFrame, labels: DataFrame, key: str = spec.KEY) -> DataFrame:
    """Inner join of rows with one label row per key; unmatched and NULL keys drop out.

    `labels` must have one row per key (see `current_labels`), so no row is multiplied.
    """
    label_cols = [c for c in labels.columns if c != key]
    joined = skew_safe_join(rows.where(F.col(key).isNotNull()), labels, key, "inner")
    return joined.select(*rows.columns, *label_cols)
