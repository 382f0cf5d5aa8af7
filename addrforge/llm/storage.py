"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from addrforge.session import checkpoint_root


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new path, unique to this call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/addrforge/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: later steps neither
    recompute it nor lose it with an executor, and the planner knows its size."""
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
