"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage and survives lost executors. Every run gets a
folder of its own; nothing is deleted here, so the folder's owner decides how
long intermediate tables are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from segmint.session import job_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return job_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder and return the written table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if `df` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def extended(df: DataFrame, **types: str) -> StructType:
    """The schema of `df` with further columns."""
    schema = StructType(list(df.schema.fields))
    for name, kind in types.items():
        schema.add(name, StructType.fromDDL(f"value {kind}")["value"].dataType)
    return schema
