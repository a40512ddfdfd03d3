"""A fitted segmentation model as tables, so that later extracts get the same segments.

`feature_scaling` has the scaler, `segment_centres` the centres and `fit_costs` the sum of squared distances
that each fit ended with. All are model-sized and written as one file each.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from segmint import spec
from segmint.operators.features import Scaler
from segmint.operators.kmeans import Model
from segmint.sources.sinks import write_report_set

SCALING = "dimension string, position int, feature string, logged boolean, mean double, stddev double"
CENTRES = "dimension string, cluster int, centre array<double>"
COSTS = "dimension string, cost double"


def save_model(spark: SparkSession, folder: str, scaler: Scaler, models: Mapping[str, Model],
               numbers: Mapping[str, Sequence[int]] | None = None) -> dict[str, str]:
    """Write the three tables under `folder`, replacing an earlier model; return their paths.

    Clusters count from 0, unless `numbers` has other numbers for them.
    """
    scaling = [(name, i, f, f not in spec.NOT_LOGGED, scaler.means[f], scaler.stddevs[f]) for name, m in models.items() for i, f in enumerate(m.features)]
    centres = [(name, numbers[name][i] if numbers else i, [float(v) for v in c]) for name, m in models.items() for i, c in enumerate(m.centres)]
    costs = [(name, m.cost) for name, m in models.items()]
    return write_report_set({"feature_scaling": spark.createDataFrame(scaling, SCALING), "segment_centres": spark.createDataFrame(centres, CENTRES),
                             "fit_costs": spark.createDataFrame(costs, COSTS)}, folder)


def model_folder(out_dir: str) -> str:
    """Where a segmentation run with outputs under `out_dir` keeps its model."""
    return posixpath.join(out_dir, "model")
