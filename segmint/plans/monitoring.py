"""Jobs that watch the data and the segments between two fits: drift, correlations, monthly trend."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmint import spec
from segmint.functions.columns import missing, present, utc_month
from segmint.operators import prepare as prep
from segmint.operators.correlations import correlations
from segmint.operators.drift import distribution_gaps
from segmint.operators.features import filled_features
from segmint.operators.labels import current_labels, skew_safe_join
from segmint.operators.updates import winning_updates
from segmint.plans.common import kpis, selected
from segmint.plans.scoring import DimensionModel, read_model, score
from segmint.sources.tables import read_table

CORRELATED = (*spec.ALL_FEATURES, *spec.CPX_CORRELATED, *spec.USAGE_CORRELATED)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every two of the logged features and the columns left out for repeating them."""
    logged = prep.log_transform(selected(kpis(spark, data_dir)).where(F.col(spec.KEY).isNotNull()).select(spec.KEY, *CORRELATED))
    return correlations(filled_features(logged, CORRELATED), CORRELATED)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the extract and each month's updates, for every feature before the log."""
    extract = kpis(spark, data_dir)
    state = prep.fit_imputer(extract)
    messages = (read_table(spark, data_dir, "kpi_updates").where(F.col(spec.KEY).isNotNull()).dropDuplicates(["update_id"])
                .withColumn("month", utc_month("measured_at")))
    months = prep.prepare_kpis(messages, state, carry=["month"])
    whole = prep.prepare_kpis(extract, state).where(F.col(spec.KEY).isNotNull())
    return distribution_gaps(whole, months, "month", spec.ALL_FEATURES).withColumnRenamed("rows", "updates")


# ---------------------------------------------------------------- monthly trend


def monthly_winners(updates: DataFrame, key: str = spec.KEY) -> DataFrame:
    """The last update of each key in every `month` that it has one in, with the key's `first` and the `following` such month."""
    dated = updates.where(F.col(key).isNotNull()).withColumn("month", utc_month("measured_at"))
    best = winning_updates(dated.withColumn("who", F.struct(key, "month")), spec.REQUIRED_COLUMNS, "who")
    history = Window.partitionBy(key).orderBy("month")
    return (best.select(*spec.REQUIRED_COLUMNS, "who.month")
            .withColumns({"first": F.min("month").over(history), "following": F.lead("month").over(history)}))


def month_number(month: str, months: list) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in months]), F.col(month)).cast("int")


def updated_versions(winners: DataFrame, months: list) -> DataFrame:
    """Updates with the months `since` to `until` (exclusive) in which they are current, counted from 1.

    An update is current until its key's next month with one. Late messages count where they were measured.
    """
    until = F.coalesce(month_number("following", months), F.lit(len(months) + 1))
    return winners.select(*spec.REQUIRED_COLUMNS, month_number("month", months).alias("since"), until.alias("until"))


def original_versions(extract: DataFrame, winners: DataFrame, months: list, key: str = spec.KEY) -> DataFrame:
    """Rows of the extract, current from month 0, which has no updates, until their key's first update."""
    first = winners.where("month = first").select(key, month_number("first", months).alias("until"))
    until = F.coalesce("until", F.lit(len(months) + 1))
    return skew_safe_join(extract, first, key, "left").select(*spec.REQUIRED_COLUMNS, F.lit(0).alias("since"), until.alias("until"))


def subscribers_by_month(labelled: DataFrame, last: int, key: str = spec.KEY) -> DataFrame:
    """(dimension, cluster, month_0, ..., month_`last`): keys with a row of that label that is current in the month.

    A key has one flag for each month, so one with many rows shrinks to few before the shuffle.
    A row without a time takes its key out of its segments.
    """
    months = {f"month_{i}": (F.col("since") <= i) & (F.col("until") > i) for i in range(last + 1)}
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.label).alias("cluster")) for d in spec.CLUSTERED_DIMENSIONS])
    covered = (labelled.select(key, "since", "until", F.inline(pairs)).groupBy(key, "dimension", "cluster")
               .agg(F.bool_and(F.col("since").isNotNull()).alias("timed"), *[F.bool_or(current).alias(m) for m, current in months.items()]))
    return covered.where("timed").groupBy("dimension", "cluster").agg(*[F.count_if(m).alias(m) for m in months])


def segment_trend(extract: DataFrame, updates: DataFrame, model: dict[str, DimensionModel], key: str = spec.KEY) -> DataFrame:
    """(month, dimension, cluster, subscribers, change) for every month with updates and every cluster of the model.

    Each version of a row is labelled once, except where a missing value takes the mean, which differs by month.
    """
    spark = extract.sparkSession
    schema = "month date, dimension string, cluster int, subscribers long, change long"
    winners = monthly_winners(updates, key).persist(StorageLevel.MEMORY_AND_DISK)
    originals = None
    try:
        months = [r["month"] for r in winners.select("month").distinct().orderBy("month").collect()]
        if not months:
            return spark.createDataFrame([], schema)
        originals = original_versions(extract, winners, months, key).persist(StorageLevel.MEMORY_AND_DISK)
        versions = updated_versions(winners, months).unionByName(originals)
        each = F.sequence("since", F.col("until") - 1)
        states = prep.fit_imputers(versions.withColumn("number", F.explode(each)), "number")
        types = {f.name: f.dataType for f in versions.schema.fields}
        fills = {c: F.element_at(F.array(*[F.lit(states[i].fills[c]) for i in range(len(months) + 1)]), F.col("since") + 1) for c in spec.IMPUTED_COLUMNS}
        unsure = F.greatest(*[missing(c, types[c]) for c in spec.IMPUTED_COLUMNS])
        spans = F.when(unsure, F.transform(each, lambda m: F.struct(m.alias("since"), (m + 1).alias("until")))).otherwise(F.array(F.struct("since", "until")))
        rows = versions.withColumn("span", F.explode(spans)).withColumns({"since": F.col("span.since"), "until": F.col("span.until")})
        labelled = score(prep.prepare_kpis(rows, prep.ImputationMeans({}, fills), carry=["since", "until"]), model, keep=[key, "since", "until"], key=key)
        counts = subscribers_by_month(labelled, len(months), key).collect()
    finally:
        winners.unpersist()
        if originals is not None:
            originals.unpersist()
    found = {(i, r["dimension"], r["cluster"]): r[f"month_{i}"] for r in counts for i in range(len(months) + 1)}
    table = [(month, d.name, c, found.get((i, d.name, c), 0), found.get((i, d.name, c), 0) - found.get((i - 1, d.name, c), 0))
             for i, month in enumerate(months, 1) for d in spec.CLUSTERED_DIMENSIONS for c in model[d.name].clusters]
    return spark.createDataFrame(table, schema)


def monthly_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers each segment of the saved model has at the end of each month."""
    return segment_trend(kpis(spark, data_dir), read_table(spark, data_dir, "kpi_updates"), read_model(spark, data_dir))


# ---------------------------------------------------------------- follow-up


def labels_as_of(rows: DataFrame, labels: DataFrame, at: str, key: str = spec.KEY) -> DataFrame:
    """Rows with the labels that their key had at the time in `at`; rows without any earlier labels drop out.

    A key's label rows, one for each run, are brought together first, so the join has one row for each key.
    """
    each_run = labels.withColumn("run", F.struct(key, "labelled_at"))
    runs = (current_labels(each_run, "run").groupBy(F.col(f"run.{key}").alias(key))
            .agg(F.sort_array(F.collect_list(F.struct("labelled_at", *spec.LABELS)), asc=False).alias("runs")))
    joined = skew_safe_join(rows, runs, key, "inner")
    earlier = F.filter("runs", lambda run: run["labelled_at"] <= F.col(at))
    return joined.withColumn("labels", F.get(earlier, F.lit(0))).where("labels is not null").select(*rows.columns, "labels.*").drop("labelled_at")


def follow_up(updates: DataFrame, labels: DataFrame, key: str = spec.KEY) -> DataFrame:
    """(month, dimension, cluster, updates, avg_...): contract descriptors measured after labelling, for each segment.

    A message counts once, in the month it was measured and for the labels its subscriber had then. A NULL label is a segment.
    """
    messages = prep.indicator_flags(updates.where(F.col(key).isNotNull()).dropDuplicates(["update_id"]))
    messages = messages.select(key, "measured_at", utc_month("measured_at").alias("month"), *spec.DESCRIPTORS)
    labelled = labels_as_of(messages, labels.where(F.col(key).isNotNull()), "measured_at", key)
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.label).alias("cluster")) for d in spec.CLUSTERED_DIMENSIONS])
    means = [F.avg(present(c, messages.schema[c].dataType)).alias(f"avg_{c}") for c in spec.DESCRIPTORS]
    return (labelled.select("month", *spec.DESCRIPTORS, F.inline(pairs)).groupBy("month", "dimension", "cluster")
            .agg(F.count(F.lit(1)).alias("updates"), *means))


def segment_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, options and cancellations of each segment's subscribers in the months after they were labelled."""
    return follow_up(read_table(spark, data_dir, "kpi_updates"), read_table(spark, data_dir, "segment_labels"))


# ---------------------------------------------------------------- reference SQL


def _correlations_sql() -> str:
    from segmint.plans.features import _logged_filled
    from segmint.plans.preparation import PREPARED_CTE
    pairs = " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation FROM f"
        for i, a in enumerate(CORRELATED) for b in CORRELATED[i + 1:])
    return ("WITH" + PREPARED_CTE + ",\nf AS MATERIALIZED (SELECT " + ", ".join(f"{_logged_filled(c)} AS {c}" for c in CORRELATED)
            + " FROM prepared WHERE user_id IS NOT NULL)\n" + pairs)


def _drift_sql() -> str:
    from segmint.plans.preparation import PREPARED_CTE, prepared_cte
    distinct = "(SELECT DISTINCT ON (update_id) * FROM kpi_updates WHERE user_id IS NOT NULL ORDER BY update_id)"
    features = ", ".join(spec.ALL_FEATURES)
    doubles = ", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in spec.ALL_FEATURES)
    return f"""WITH whole AS MATERIALIZED (WITH{PREPARED_CTE} SELECT {doubles} FROM prepared WHERE user_id IS NOT NULL),
parts AS MATERIALIZED (WITH{prepared_cte(distinct, ("measured_at",))}
  SELECT CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS month, {doubles} FROM prepared),
months AS (SELECT month, count(*) AS updates FROM parts GROUP BY month),
long AS (
  SELECT m.month, feature, value, 1.0 / (SELECT count(*) FROM whole) AS step FROM (UNPIVOT whole ON {features} INTO NAME feature VALUE value), months m
  UNION ALL
  SELECT month, feature, value, -1.0 / updates FROM (UNPIVOT parts ON {features} INTO NAME feature VALUE value) JOIN months USING (month)),
steps AS (SELECT month, feature, value, sum(step) AS step FROM long GROUP BY ALL),
gaps AS (SELECT month, feature, abs(sum(step) OVER (PARTITION BY month, feature ORDER BY value)) AS gap FROM steps)
SELECT month, feature, any_value(updates) AS updates, max(gap) AS distance FROM gaps JOIN months USING (month) GROUP BY month, feature"""


def _follow_up_sql() -> str:
    from segmint.plans.labelled import _avg_sql
    means = ", ".join(f"{_avg_sql(c)} AS avg_{c}" for c in spec.DESCRIPTORS)
    parts = "\nUNION ALL\n".join(f"SELECT month, '{d.name}' AS dimension, {d.label} AS cluster, count(*) AS updates, {means} FROM labelled GROUP BY 1, 3"
                                 for d in spec.CLUSTERED_DIMENSIONS)
    order = ", ".join(f"l.{c} NULLS LAST" for c in spec.LABELS)
    return f"""WITH messages AS (SELECT DISTINCT ON (update_id) * FROM kpi_updates WHERE user_id IS NOT NULL ORDER BY update_id),
labelled AS MATERIALIZED (
  SELECT * FROM (
    SELECT m.*, CAST(date_trunc('month', timezone('UTC', m.measured_at)) AS DATE) AS month, {", ".join(f"l.{c}" for c in spec.LABELS)},
           CASE WHEN kuendigung3_12 = 3 THEN 1 ELSE 0 END AS kuendigung3_12_3, CASE WHEN kuendigung3_12 = 13 THEN 1 ELSE 0 END AS kuendigung3_12_13,
           row_number() OVER (PARTITION BY m.update_id ORDER BY l.labelled_at DESC, {order}) AS nth
    FROM messages m JOIN segment_labels l ON l.user_id = m.user_id AND l.labelled_at <= m.measured_at) WHERE nth = 1)
{parts}"""


SEGMENT_FOLLOW_UP_SQL = _follow_up_sql()
FEATURE_CORRELATIONS_SQL = _correlations_sql()
FEATURE_DRIFT_SQL = _drift_sql()
