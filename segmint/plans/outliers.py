"""Subscribers that fit their segment worst, for review: machine lines, test cards, wrong data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint import spec
from segmint.functions.vectors import squared_distances
from segmint.operators import prepare as prep
from segmint.plans.common import kpis
from segmint.plans.scoring import DimensionModel, read_model, standardized

LISTED = 20


def furthest_rows(prepared_rows: DataFrame, models: dict[str, DimensionModel], n: int, key: str = spec.KEY) -> DataFrame:
    """For each dimension and cluster, the n keys furthest from the centre: (dimension, cluster, rank, key, distance, feature).

    A key counts once in a cluster, by its row of largest distance. `feature` differs most from the centre, the first
    one on a tie. Equal distances rank by key. Each task passes on only its own n keys for each cluster,
    which hold all of the overall n that it has, so a key with very many rows costs no more than others.
    """
    rows, names = standardized(prepared_rows, models, [key], key)
    plans = [(d, columns, np.asarray(models[d].centres), np.asarray(models[d].clusters), np.asarray(models[d].features)) for d, columns in names.items()]

    def best(found: pd.DataFrame) -> pd.DataFrame:
        ordered = found.sort_values(["distance", key, "place"], ascending=[False, True, True]).drop_duplicates(["dimension", "cluster", key])
        return ordered.groupby(["dimension", "cluster"]).head(n)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            parts = [] if held is None else [held]
            for d, columns, centres, clusters, features in plans:
                x = batch[columns].to_numpy(dtype=float)
                apart = squared_distances(x, centres)
                nearest = apart.argmin(axis=1)
                place = np.abs(x - centres[nearest]).argmax(axis=1)
                parts.append(pd.DataFrame({"dimension": d, "cluster": clusters[nearest], key: batch[key], "distance": np.sqrt(apart.min(axis=1)),
                                           "place": place, "feature": features[place]}))
            held = best(pd.concat(parts, ignore_index=True))
        if held is not None:
            yield held

    key_type = prepared_rows.schema[key].dataType.simpleString()
    listed = rows.mapInPandas(pick, f"dimension string, cluster int, `{key}` {key_type}, distance double, place int, feature string")
    once = (listed.groupBy("dimension", "cluster", key).agg(F.max(F.struct("distance", (-F.col("place")).alias("place"), "feature")).alias("row"))
            .select("dimension", "cluster", key, "row.distance", "row.feature"))
    rank = F.row_number().over(Window.partitionBy("dimension", "cluster").orderBy(F.desc("distance"), key))
    return once.withColumn("rank", rank).where(F.col("rank") <= n).select("dimension", "cluster", "rank", key, "distance", "feature")


def atypical_subscribers(spark: SparkSession, data_dir: str, n: int = LISTED) -> DataFrame:
    """The n subscribers of each segment of the saved model that are furthest from its centre."""
    return furthest_rows(prep.prepare_kpis(kpis(spark, data_dir)), read_model(spark, data_dir), n)


# ---------------------------------------------------------------- reference SQL


def _atypical_sql() -> str:
    from segmint.plans.scoring import SCORE_SUBSCRIBERS_SQL
    head = SCORE_SUBSCRIBERS_SQL.rsplit("\nSELECT ", 1)[0]
    parts = []
    for d in spec.CLUSTERED_DIMENSIONS:
        gaps = [f"abs(z_{d.name}_{j} - c.centre[{j + 1}])" for j in range(len(d.features))]
        names = ", ".join(f"'{f}'" for f in d.features)
        parts.append(f"""SELECT '{d.name}' AS dimension, cluster, user_id, sqrt(apart) AS distance,
       [{names}][list_position(gaps, list_max(gaps))] AS feature
FROM (SELECT c.cluster, user_id, {" + ".join(f"{g} * {g}" for g in gaps)} AS apart, [{", ".join(gaps)}] AS gaps,
             row_number() OVER (PARTITION BY z.row ORDER BY apart, c.cluster) AS near
      FROM (SELECT *, row_number() OVER () AS row FROM z) z JOIN segment_centres c ON c.dimension = '{d.name}') WHERE near = 1""")
    return head + ",\nplaced AS (" + "\nUNION ALL\n".join(parts) + f"""),
once AS (SELECT DISTINCT ON (dimension, cluster, user_id) * FROM placed ORDER BY dimension, cluster, user_id, distance DESC)
SELECT dimension, cluster, CAST(rank AS INTEGER) AS rank, user_id, distance, feature
FROM (SELECT *, row_number() OVER (PARTITION BY dimension, cluster ORDER BY distance DESC, user_id) AS rank FROM once)
WHERE rank <= {LISTED}"""


ATYPICAL_SUBSCRIBERS_SQL = _atypical_sql()
