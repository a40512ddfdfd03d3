"""Upserting the KPI update feed into the extract.

The winning update of a subscriber has the latest measured_at, then the latest
arrived_at, then the largest update_id; a redelivered message is the same
message. Winners are a max over an ordered struct (one candidate per key and
task before the shuffle); extract rows of updated subscribers are removed with
an anti join that keeps hot keys out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint import spec
from segmint.operators.labels import skew_safe_join

ORDER_COLUMNS = ("measured_at", "arrived_at", "update_id")


def winning_updates(updates: DataFrame, columns: Sequence[str] = spec.EXTRACT_COLUMNS,
                    key: str = spec.KEY) -> DataFrame:
    """One row per non-NULL key: the winning update's columns plus its ordering columns."""
    payload = [c for c in columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS], *[F.col(c) for c in payload])).alias("w")
    return (updates.where(F.col(key).isNotNull())
            .groupBy(key).agg(best)
            .select(key, *[F.col(f"w.{c}").alias(c) for c in payload],
                    *[F.col(f"w.{c}").alias(c) for c in ORDER_COLUMNS]))


def merge_updates(extract: DataFrame, updates: DataFrame, columns: Sequence[str] = spec.EXTRACT_COLUMNS,
                  key: str = spec.KEY) -> DataFrame:
    """The current KPI rows: winners replace every extract row of their key; others stay.

    Columns: the extract columns and update_id (NULL on kept extract rows).
    Values are copied, not cleaned.
    """
    winners = winning_updates(updates, columns, key)
    kept = skew_safe_join(extract.select(*columns), winners.select(key), key, "left_anti")
    return (winners.select(*columns, "update_id")
            .unionByName(kept.select(*columns, F.lit(None).cast("long").alias("update_id"))))


def merge_into_snapshot(snapshot: DataFrame, batch: DataFrame, columns: Sequence[str] = spec.EXTRACT_COLUMNS,
                        key: str = spec.KEY) -> DataFrame:
    """Apply a batch of updates to a snapshot that carries each row's ordering columns.

    A batch winner replaces the snapshot rows of its key unless the snapshot row
    came from a message that orders after it; applying the same batch twice gives
    the same snapshot. Snapshot rows from the original extract have NULL ordering
    columns and always lose.
    """
    winners = winning_updates(batch, columns, key)
    current = (snapshot.where(F.col("update_id").isNotNull())
               .select(key, *[F.col(c).alias(f"cur_{c}") for c in ORDER_COLUMNS]))
    challenger = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    incumbent = F.struct(*[F.col(f"cur_{c}") for c in ORDER_COLUMNS])
    accepted = (winners.join(current, key, "left")
                .where(F.col("cur_update_id").isNull() | (challenger > incumbent))
                .select(*columns, *ORDER_COLUMNS))
    kept = skew_safe_join(snapshot, accepted.select(key), key, "left_anti")
    return accepted.unionByName(kept.select(*columns, *ORDER_COLUMNS))


# ---------------------------------------------------------------- reference SQL

_EXTRACT = ", ".join(spec.EXTRACT_COLUMNS)

WINNERS_CTE = """
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY measured_at DESC, arrived_at DESC, update_id DESC) AS rn
    FROM kpi_updates WHERE user_id IS NOT NULL) WHERE rn = 1
)"""

MERGED_SELECT = f"""
SELECT {_EXTRACT}, update_id FROM winners
UNION ALL
SELECT {", ".join("k." + c for c in spec.EXTRACT_COLUMNS)}, CAST(NULL AS BIGINT) AS update_id
FROM subscriber_kpis k
WHERE k.user_id IS NULL OR k.user_id NOT IN (SELECT user_id FROM winners)
"""
