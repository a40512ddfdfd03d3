"""KPI preparation: recode, fill, impute, derive ratios, rescale, convert, flag, select, log.

Each step is a `DataFrame -> DataFrame` projection that keeps the other columns,
so the steps compose with `DataFrame.transform` and Catalyst collapses them into
one projection over the scan. The only action is the imputation fit, which
brings five means (model-sized state) to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from segmint import spec
from segmint.functions.columns import (equality_flag, fill_missing, is_floating, ln1p, present,
                                       ratio_or_zero, recode)


def _types(df: DataFrame) -> dict[str, DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def recode_sentinel(df: DataFrame, column: str = "clv_agg", old=spec.CLV_SENTINEL,
                    new=spec.CLV_SENTINEL_VALUE) -> DataFrame:
    """Replace a sentinel value by another; NULL and other values pass through."""
    return df.withColumn(column, recode(column, old, new).cast(_types(df)[column]))


def fill_constant(df: DataFrame, columns: Sequence[str] = spec.CEX_RATES, value=0) -> DataFrame:
    """NULL (and NaN in floating columns) become `value` in the given columns."""
    types = _types(df)
    return df.withColumns({c: fill_missing(c, types[c], value) for c in columns})


# ---------------------------------------------------------------- imputation


@dataclass(frozen=True)
class ImputationMeans:
    """Fitted imputation state: the fill value of each column, in the column's own type."""

    means: Mapping[str, float]
    fills: Mapping[str, float | int]


def column_means(df: DataFrame, columns: Sequence[str] = spec.IMPUTED_COLUMNS) -> DataFrame:
    """One row: `mean_<c>` over the values that are neither NULL nor NaN (NULL if none).

    Integer columns are summed exactly as decimals, so the mean does not depend
    on the order of the rows; floating columns use the plain average.
    """
    return df.agg(*_mean_exprs(df, columns))


def _mean_exprs(df: DataFrame, columns: Sequence[str]):
    types = _types(df)
    out = []
    for c in columns:
        if is_floating(types[c]):
            out.append(F.avg(present(c, types[c])).alias(f"mean_{c}"))
        else:
            out.append((F.sum(F.col(c).cast(DecimalType(38, 0))).cast("double") / F.count(c))
                       .alias(f"mean_{c}"))
    return out


def fit_imputer(df: DataFrame, columns: Sequence[str] = spec.IMPUTED_COLUMNS) -> ImputationMeans:
    """Fit the means in one aggregate; integer fills are truncated toward zero, exactly.

    Raises ValueError naming every column that has no present value at all.
    """
    return _imputer(df.agg(*_imputer_exprs(df, columns)).first(), _types(df), columns)


def fit_imputers(df: DataFrame, group: str, columns: Sequence[str] = spec.IMPUTED_COLUMNS) -> dict:
    """`fit_imputer` for each value of `group`, of which there should be few, in one aggregate."""
    rows = df.groupBy(group).agg(*_imputer_exprs(df, columns)).collect()
    return {row[group]: _imputer(row, _types(df), columns) for row in rows}


def _imputer_exprs(df: DataFrame, columns: Sequence[str]):
    types = _types(df)
    aggs = list(_mean_exprs(df, columns))
    for c in columns:
        if not is_floating(types[c]):
            aggs.append(F.sum(F.col(c).cast(DecimalType(38, 0))).alias(f"sum_{c}"))
        aggs.append(F.count(present(c, types[c])).alias(f"n_{c}"))
    return aggs


def _imputer(row: Row, types: Mapping[str, DataType], columns: Sequence[str]) -> ImputationMeans:
    empty = [c for c in columns if row[f"n_{c}"] == 0]
    if empty:
        raise ValueError(f"cannot impute: no present value in column(s) {', '.join(empty)}")
    means, fills = {}, {}
    for c in columns:
        means[c] = float(row[f"mean_{c}"])
        if is_floating(types[c]):
            fills[c] = means[c]
        else:
            total, n = Decimal(row[f"sum_{c}"]), int(row[f"n_{c}"])
            q = abs(int(total)) // n
            fills[c] = q if total >= 0 else -q
    return ImputationMeans(means, fills)


def impute(df: DataFrame, state: ImputationMeans) -> DataFrame:
    """Missing values take the fitted fill; the column type is kept."""
    types = _types(df)
    return df.withColumns({c: fill_missing(c, types[c], v) for c, v in state.fills.items()})


# ------------------------------------------------------------ derived values


def ratio_share(df: DataFrame) -> DataFrame:
    """calls_data_ratio = calls / (data records + calls); 0.0 where undefined."""
    return df.withColumn(spec.CALLS_DATA_RATIO, ratio_or_zero(
        F.col("calls_sum"), F.col("data_records_sum") + F.col("calls_sum")))


def ratio_per_record(df: DataFrame) -> DataFrame:
    """data_sessions = data volume (bytes) / data records; 0.0 where undefined."""
    return df.withColumn(spec.DATA_SESSIONS, ratio_or_zero("data_volume_sum", "data_records_sum"))


def ratio_part(df: DataFrame) -> DataFrame:
    """lte_ratio = LTE records / data records, not clamped; 0.0 where undefined."""
    return df.withColumn(spec.LTE_RATIO, ratio_or_zero("LTE_data_records_sum", "data_records_sum"))


def rescale(df: DataFrame, factors: Mapping[str, float] = spec.RATE_FACTORS) -> DataFrame:
    """Multiply each column by its factor."""
    return df.withColumns({c: F.col(c) * F.lit(float(f)) for c, f in factors.items()})


def convert_units(df: DataFrame) -> DataFrame:
    """Volume from bytes to GiB, volume per record from bytes to MiB (exact powers of two)."""
    return df.withColumns({
        "data_volume_sum": F.col("data_volume_sum").cast("double") / F.lit(spec.GIB),
        spec.DATA_SESSIONS: F.col(spec.DATA_SESSIONS) / F.lit(spec.MIB),
    })


def indicator_flags(df: DataFrame, column: str = spec.CANCELLATION_COLUMN,
                    flags: Mapping[str, int] = spec.CANCELLATION_FLAGS) -> DataFrame:
    """One 0/1 int column per code of interest; NULL gives 0."""
    return df.withColumns({name: equality_flag(column, v) for name, v in flags.items()})


# ------------------------------------------------------------ composite


def prepare_kpis(kpis: DataFrame, state: ImputationMeans | None = None,
                 carry: Sequence[str] = ()) -> DataFrame:
    """The full preparation: 21 raw columns in, 26 prepared columns out (then `carry`, unchanged).

    Order matters: ratios see imputed values and the volume in bytes; rates are
    rescaled after their fill. `state` defaults to means fitted on `kpis` itself.
    """
    if state is None:
        state = fit_imputer(kpis)
    return (kpis.transform(recode_sentinel)
            .transform(fill_constant)
            .transform(lambda d: impute(d, state))
            .transform(ratio_share)
            .transform(ratio_per_record)
            .transform(ratio_part)
            .transform(rescale)
            .transform(convert_units)
            .transform(indicator_flags)
            .select(*spec.PREPARED_COLUMNS, *carry))


def select_features(prepared: DataFrame, columns: Sequence[str] = spec.SELECTED_COLUMNS) -> DataFrame:
    """Key, features, descriptors and correlated columns, in that order."""
    return prepared.select(*columns)


def log_transform(df: DataFrame, exempt: Sequence[str] = spec.NOT_LOGGED,
                  key: str = spec.KEY) -> DataFrame:
    """ln(x + 1) as double in place on every column but the key and the exempt ones."""
    return df.withColumns({c: ln1p(c) for c in df.columns if c != key and c not in exempt})
