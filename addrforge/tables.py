"""Access to the input tables of an address register, stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "manifests",
    "source_features",
    "streets",
    "house_numbers",
    "unit_versions",
    "localities",
    "civic_access",
    "coord_harvest",
    "parcels",
    "buildings",
    "street_segments",
    "census_addresses",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
