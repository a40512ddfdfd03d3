"""Scoring against a saved segmentation model, and segment migration between runs.

A saved model is two small tables: the scaler (`feature_scaling`: dimension,
position, feature, logged, mean, stddev) and the centres (`segment_centres`:
dimension, cluster, centre). Both are model-sized; their sizes are checked
before they are brought to the driver and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint import spec
from segmint.functions.columns import ln1p, zero_if_missing
from segmint.functions.vectors import Labeller, add_labels
from segmint.operators import prepare as prep
from segmint.operators import reports
from segmint.operators.labels import current_labels, skew_safe_join
from segmint.plans.common import kpis, selected
from segmint.session import result_dir
from segmint.sources.tables import read_table

# Largest saved model accepted for inlining (rows of either model table).
MAX_MODEL_ROWS = 10_000


@dataclass(frozen=True)
class DimensionModel:
    name: str
    features: tuple[str, ...]
    logged: tuple[bool, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]
    clusters: tuple[int, ...]
    centres: tuple[tuple[float, ...], ...]

    def z(self) -> list[Column]:
        """Standardised feature expressions over prepared columns."""
        out = []
        for f, lg, m, s in zip(self.features, self.logged, self.means, self.stddevs):
            v = zero_if_missing(ln1p(f) if lg else F.col(f))
            out.append((v - F.lit(m)) / F.lit(s) if s else F.lit(0.0))  # a constant feature
        return out

    def labeller(self, names: Sequence[str]) -> Labeller:
        """Labels the standardised vectors held in the named columns."""
        return Labeller(names, self.centres, self.clusters)


def _bounded_collect(df: DataFrame, what: str):
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"{what} has more than {MAX_MODEL_ROWS} rows; too large to inline")
    return rows


def load_model(scaling: DataFrame, centres: DataFrame) -> dict[str, DimensionModel]:
    """Read a saved model from its two tables (copies of a row count once)."""
    sc = _bounded_collect(scaling.dropDuplicates(["dimension", "position"]), "feature_scaling")
    ce = _bounded_collect(centres.dropDuplicates(["dimension", "cluster"]), "segment_centres")
    models = {}
    for name in sorted({r["dimension"] for r in sc}):
        feats = sorted((r for r in sc if r["dimension"] == name), key=lambda r: r["position"])
        cents = sorted((r for r in ce if r["dimension"] == name), key=lambda r: r["cluster"])
        if not cents:
            raise ValueError(f"saved model has no centres for dimension {name!r}")
        for c in cents:
            if len(c["centre"]) != len(feats):
                raise ValueError(f"centre {c['cluster']} of {name!r} has {len(c['centre'])} values, "
                                 f"expected {len(feats)}")
        models[name] = DimensionModel(
            name, tuple(r["feature"] for r in feats), tuple(bool(r["logged"]) for r in feats),
            tuple(float(r["mean"]) for r in feats), tuple(float(r["stddev"] or 0) for r in feats),
            tuple(int(c["cluster"]) for c in cents), tuple(tuple(float(v) for v in c["centre"]) for c in cents))
    return models


def read_model(spark: SparkSession, data_dir: str) -> dict[str, DimensionModel]:
    return load_model(read_table(spark, data_dir, "feature_scaling"), read_table(spark, data_dir, "segment_centres"))


def standardized(prepared_rows: DataFrame, models: dict[str, DimensionModel], keep: Sequence[str] = (spec.KEY,),
                 key: str = spec.KEY) -> tuple[DataFrame, dict[str, list[str]]]:
    """The keyed rows with every dimension's standardised vector, and the names of its columns."""
    names = {d.name: [f"__z_{d.name}_{j}" for j in range(len(models[d.name].features))] for d in spec.CLUSTERED_DIMENSIONS}
    zs = [z.alias(name) for d, columns in names.items() for name, z in zip(columns, models[d].z(), strict=True)]
    return prepared_rows.where(F.col(key).isNotNull()).select(*keep, *zs), names


def score(prepared_rows: DataFrame, models: dict[str, DimensionModel], keep: Sequence[str] = (spec.KEY,),
          key: str = spec.KEY) -> DataFrame:
    """Label every keyed prepared row with the saved model of each clustered dimension."""
    rows, names = standardized(prepared_rows, models, keep, key)
    labels = {spec.dimension(d).label: models[d].labeller(columns) for d, columns in names.items()}
    return add_labels(rows, labels, drop=[c for columns in names.values() for c in columns])


def score_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the saved model for every keyed row of the extract, without refitting."""
    rows = kpis(spark, data_dir)
    return score(prep.prepare_kpis(rows), read_model(spark, data_dir))


def score_current_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved-model segments of the current KPI snapshot: the extract with the update feed applied.

    The snapshot is prepared with its own imputation means, as the monthly cycle
    on corrected data does, and labelled without refitting. `update_id` names the
    update that replaced a subscriber's rows (NULL where the extract row stands),
    so corrected rows can be compared with the labels of the uncorrected extract.
    The snapshot is written to `out_dir` (under the shared folder by default)
    first, so the merge runs once although the means and the labels both read it.
    """
    from segmint.plans.segmentation import merge_kpi_updates
    snapshot = merge_kpi_updates(spark, data_dir, out_dir or result_dir(spark, data_dir, "scoring", "current_snapshot"))
    prepared_rows = prep.prepare_kpis(snapshot, carry=["update_id"])
    return score(prepared_rows, read_model(spark, data_dir), keep=[spec.KEY, "update_id"])


def migration(scored: DataFrame) -> DataFrame:
    """(dimension, previous_cluster, current_cluster, rows) over rows with earlier and current labels."""
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(f"earlier_{d.label}").alias("previous_cluster"),
                               F.col(d.label).alias("current_cluster")) for d in spec.CLUSTERED_DIMENSIONS])
    return (scored.select(F.inline(pairs))
            .groupBy("dimension", "previous_cluster", "current_cluster")
            .agg(F.count(F.lit(1)).alias("rows")))


def _earlier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_labels(read_table(spark, data_dir, "segment_labels")).select(
        spec.KEY, *[F.col(d.label).alias(f"earlier_{d.label}") for d in spec.CLUSTERED_DIMENSIONS])


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How subscribers move from the last kept labels to the saved model's labels.

    The earlier labels are joined to the raw rows, so that rows are labelled once, after the join.
    """
    rows = kpis(spark, data_dir)
    state = prep.fit_imputer(rows)
    both = skew_safe_join(rows, _earlier_labels(spark, data_dir), spec.KEY, "inner")
    earlier = [f"earlier_{d.label}" for d in spec.CLUSTERED_DIMENSIONS]
    return migration(score(prep.prepare_kpis(both, state, carry=earlier), read_model(spark, data_dir), keep=earlier))


def segment_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How segment profiles move from the kept run's labels to the saved model's labels.

    Rows are the selected, prepared rows of the extract with a key. The earlier
    labelling is the latest kept label row of each subscriber (rows without one
    are unlabelled there); the current one is the saved model. Per dimension,
    segment and profile column: both means, the change and both segment sizes.
    """
    stored = _earlier_labels(spark, data_dir)
    rows = selected(kpis(spark, data_dir)).where(F.col(spec.KEY).isNotNull())
    both = skew_safe_join(rows, stored, spec.KEY, "left")
    scored = score(both, read_model(spark, data_dir), keep=both.columns)
    return reports.profile_drift(scored, [f"earlier_{d.label}" for d in spec.CLUSTERED_DIMENSIONS],
                                 [d.label for d in spec.CLUSTERED_DIMENSIONS])


# ---------------------------------------------------------------- reference SQL


def _z_sql(dim: spec.Dimension, scaling: str = "feature_scaling") -> list[str]:
    out = []
    for j, f in enumerate(dim.features):
        cell = f"(SELECT {{}} FROM {scaling} WHERE dimension = '{dim.name}' AND position = {j} LIMIT 1)"
        x = f"CAST({f} AS DOUBLE)"
        logged = f"CASE WHEN {x} > -1 THEN ln({x} + 1) END"
        v = f"CASE WHEN {cell.format('logged')} THEN {logged} ELSE {x} END"
        out.append(f"((CASE WHEN ({v}) IS NULL OR isnan({v}) THEN 0.0 ELSE {v} END) - {cell.format('mean')})"
                   f" / {cell.format('stddev')}")
    return out


def nearest_sql(dim: spec.Dimension, zs: list[str], centres: str = "segment_centres") -> str:
    """Correlated subquery: the cluster of `centres` nearest to the vector `zs`, ties to the lowest."""
    dist = " + ".join(f"({z} - c.centre[{j + 1}]) * ({z} - c.centre[{j + 1}])" for j, z in enumerate(zs))
    return (f"(SELECT c.cluster FROM {centres} c WHERE c.dimension = '{dim.name}' "
            f"ORDER BY {dist}, c.cluster LIMIT 1)")


def score_sql(source: str = "subscriber_kpis", extra: tuple[str, ...] = (), preamble: str = "",
              means_source: str = "subscriber_kpis") -> str:
    """Rows of `source` with a key, prepared with the means of `means_source`, labelled by the saved model.

    `preamble` holds CTEs (each followed by a comma) that define `source`.
    """
    from segmint.plans.preparation import prepared_cte
    zcols = ", ".join(f"{z} AS z_{d.name}_{j}" for d in spec.CLUSTERED_DIMENSIONS
                      for j, z in enumerate(_z_sql(d)))
    labels = ", ".join(
        nearest_sql(d, [f"z_{d.name}_{j}" for j in range(len(d.features))]) + f" AS {d.label}"
        for d in spec.CLUSTERED_DIMENSIONS)
    keep = "".join(f"{c}, " for c in extra)
    return ("WITH " + preamble + prepared_cte(source, extra, means_source=means_source) +
            f",\nz AS (SELECT {keep}user_id, {zcols} FROM prepared WHERE user_id IS NOT NULL)\n"
            f"SELECT {keep}user_id, {labels} FROM z")


SCORE_SUBSCRIBERS_SQL = score_sql()


def _snapshot_score_sql() -> str:
    from segmint.operators.updates import MERGED_SELECT, WINNERS_CTE
    labels = ", ".join(d.label for d in spec.CLUSTERED_DIMENSIONS)
    scored = score_sql("snapshot", ("update_id",),
                       WINNERS_CTE.strip() + ",\nsnapshot AS MATERIALIZED (" + MERGED_SELECT + "),", "snapshot")
    return f"SELECT user_id, update_id, {labels} FROM ({scored})"


SCORE_CURRENT_SNAPSHOT_SQL = _snapshot_score_sql()


def _migration_sql() -> str:
    from segmint.plans.labelled import CURRENT_LABELS_CTE
    scored = score_sql()
    body = scored[len("WITH"):]
    head, select = body.rsplit("\nSELECT ", 1)
    pairs = " UNION ALL ".join(
        f"SELECT '{d.name}' AS dimension, p.{d.label} AS previous_cluster, s.{d.label} AS current_cluster "
        f"FROM scored s JOIN current p ON s.user_id = p.user_id" for d in spec.CLUSTERED_DIMENSIONS)
    return ("WITH" + head + ",\nscored AS (SELECT " + select + ")," + CURRENT_LABELS_CTE +
            f"\nSELECT dimension, previous_cluster, current_cluster, count(*) AS rows FROM ({pairs}) GROUP BY 1, 2, 3")


SEGMENT_MIGRATION_SQL = _migration_sql()


def _drift_sql() -> str:
    from segmint.plans.labelled import CURRENT_LABELS_CTE, _avg_sql
    from segmint.plans.preparation import prepared_cte
    dims = spec.CLUSTERED_DIMENSIONS
    cols = ", ".join("p." + c for c in spec.SELECTED_COLUMNS)
    earlier = ", ".join(f"c.{d.label} AS earlier_{d.label}" for d in dims)
    zcols = ", ".join(f"{z} AS z_{d.name}_{j}" for d in dims for j, z in enumerate(_z_sql(d)))
    labels = ", ".join(nearest_sql(d, [f"z_{d.name}_{j}" for j in range(len(d.features))]) + f" AS {d.label}"
                       for d in dims)
    parts = [f"SELECT '{d.name}' AS dimension, {col} AS cluster, '{c}' AS measure, '{run}' AS run, "
             f"{_avg_sql(c)} AS value, count(*) AS n FROM scored WHERE {col} IS NOT NULL GROUP BY 2"
             for d in dims for c in d.profile
             for run, col in (("earlier", f"earlier_{d.label}"), ("current", d.label))]
    return ("WITH" + prepared_cte() + "," + CURRENT_LABELS_CTE + f""",
paired AS (SELECT {cols}, {earlier} FROM prepared p LEFT JOIN current c ON p.user_id = c.user_id
         WHERE p.user_id IS NOT NULL),
zt AS (SELECT *, {zcols} FROM paired),
scored AS MATERIALIZED (SELECT *, {labels} FROM zt),
prof AS (""" + "\nUNION ALL\n".join(parts) + """)
SELECT coalesce(e.dimension, c.dimension) AS dimension, coalesce(e.cluster, c.cluster) AS cluster,
       coalesce(e.measure, c.measure) AS measure, e.value AS earlier_value, c.value AS current_value,
       c.value - e.value AS change, CAST(coalesce(e.n, 0) AS BIGINT) AS earlier_count,
       CAST(coalesce(c.n, 0) AS BIGINT) AS current_count
FROM (SELECT * FROM prof WHERE run = 'earlier') e
FULL OUTER JOIN (SELECT * FROM prof WHERE run = 'current') c
  ON e.dimension = c.dimension AND e.cluster = c.cluster AND e.measure = c.measure""")


SEGMENT_PROFILE_DRIFT_SQL = _drift_sql()
