"""Unions of many files: same-schema shards tagged by file name, and sources whose field sets
drift over time.

Both are single multi-path scans: Spark lists the files once, plans one task per split and
merges schemas from the Parquet footers, instead of one read and one union per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# the shard code is the name of the '<code>.parquet' file or folder a row was read from
SHARD_IN_FOLDER = r"/([^/]+)\.parquet/[^/]+$"
SHARD_IN_FILE = r"/([^/]+)\.parquet$"


def shard_code(path_col) -> F.Column:
    folder = F.regexp_extract(path_col, SHARD_IN_FOLDER, 1)
    return F.when(folder != "", folder).otherwise(F.regexp_extract(path_col, SHARD_IN_FILE, 1))


def union_shards(spark: SparkSession, paths: str | Sequence[str], tag: str = "shard",
                 fmt: str = "parquet") -> DataFrame:
    """UNION ALL of same-schema shards, every row kept, with ``tag`` = the code in the name of
    the ``<code>.parquet`` file (or Spark output folder) the row came from."""
    df = spark.read.format(fmt).load(paths if isinstance(paths, str) else list(paths))
    return df.withColumn(tag, shard_code(F.col("_metadata.file_path")))


def union_evolving(spark: SparkSession, paths: str | Sequence[str], first: Sequence[str] = (),
                   last: Sequence[str] = ("x", "y")) -> DataFrame:
    """Union by column name of Parquet tables whose columns differ: a column missing from a
    table is null there. Columns come out as ``first``, the rest sorted by name, then ``last``."""
    df = spark.read.option("mergeSchema", "true").parquet(*([paths] if isinstance(paths, str) else paths))
    head = [c for c in first if c in df.columns]
    tail = [c for c in last if c in df.columns]
    middle = sorted(c for c in df.columns if c not in head and c not in tail)
    return df.select(*head, *middle, *tail)
