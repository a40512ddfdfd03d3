"""Where jobs keep their outputs and intermediate tables.

Outputs that must survive executor loss go to the shared folder that the cluster
names in `spark.checkpoint.dir`; the package never picks a machine-local folder.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write tables need a shared folder; "
            "set it on the session (for example with --conf spark.checkpoint.dir=...)")
    return value.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the shared folder for one job's outputs."""
    return posixpath.join(shared_dir(spark), "segmint", *parts)


def result_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable sub-folder for what a job makes of one data folder: a re-run replaces it, other data do not."""
    return job_dir(spark, *parts, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])
