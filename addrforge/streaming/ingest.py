"""Resumable ingestion with Structured Streaming.

Deliveries land as files (one per package or page). A file stream picks up only files it has not
committed yet, so a job that stops between files resumes where it left off, and ``availableNow``
runs drain what is there and stop, like a batch job that remembers its progress. The progress
(checkpoint) and the output live under one folder per as-of time: a run for another as-of time
starts afresh instead of mixing two versions of the world.

Repeated records are dropped by their id: the state store keeps every id seen so far, partitioned by
id hash across the cluster, so memory per task stays bounded however long the stream runs. Where the
first delivery counts and later ones differ, each micro-batch picks it by file and row order beforehand.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrforge.operators import catalog as cat
from addrforge.operators.conform import conform_features, conform_specs
from addrforge.session import cut_lineage

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_folder(root: str, as_of: str) -> tuple[str, str]:
    """(checkpoint, output) folders of the run for ``as_of`` under ``root``."""
    tag = "".join(ch if ch.isalnum() else "-" for ch in as_of)
    return os.path.join(root, f"as-of-{tag}", "checkpoint"), os.path.join(root, f"as-of-{tag}", "output")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def append_until_drained(df: DataFrame, output: str, checkpoint: str, fmt: str = "parquet",
                         name: str | None = None) -> None:
    """Append everything the stream has not processed yet to ``output`` and stop."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start(output)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def conform_stream(features: DataFrame, manifests: DataFrame, layer: str = "addresses") -> DataFrame:
    """Conformed addresses of a stream of raw features: the static conform specs of every
    runnable entry are joined to each micro-batch, and each feature id is emitted once."""
    specs = cut_lineage(conform_specs(cat.runnable_entries(manifests, layer)))
    return conform_features(features, specs, dedupe=False).dropDuplicates(["feature_id"])


def ingest_incremental(spark: SparkSession, delivered: str, manifests: DataFrame, root: str, as_of: str,
                       schema: T.StructType, files_per_batch: int | None = None) -> str:
    """Conform the feature files delivered to ``delivered`` and append them to the output of the
    ``as_of`` run under ``root``; returns the output folder. Calling it again after more files
    arrive processes only the new files."""
    checkpoint, output = run_folder(root, as_of)
    stream = file_stream(spark, delivered, schema, files_per_batch=files_per_batch)
    append_until_drained(conform_stream(stream, manifests), output, checkpoint)
    return output


#: When a row was delivered, as text in that order: when its file arrived, the file, and the row's place there.
DELIVERED = "_delivered"


def with_delivery(stream: DataFrame) -> DataFrame:
    """A stream of Parquet files with each row's delivery order."""
    return stream.withColumn(DELIVERED, F.format_string(
        "%020d %s %020d", F.unix_micros("_metadata.file_modification_time"), "_metadata.file_path", "_metadata.row_index"))


def earliest_rows(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The earliest delivered row of each key among ``batches``. Later rows are let go whenever as many
    new rows as kept ones have come, so memory follows the keys and not their repeats."""
    def reduced(tables: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(tables).sort_by(DELIVERED)
        places = pa.table({"key": rows[key], "place": pa.array(range(rows.num_rows), pa.int64())})
        return rows.take(places.group_by("key").aggregate([("place", "min")])["place_min"])

    tables, kept, new = [], 0, 0
    for batch in batches:
        tables.append(pa.Table.from_batches([batch]))
        new += batch.num_rows
        if new > max(kept, 50_000):
            tables = [reduced(tables)]
            kept, new = tables[0].num_rows, 0
    if tables:
        yield from reduced(tables).to_batches(max_chunksize=10_000)


def keep_earliest(stream: DataFrame, key: str) -> DataFrame:
    """The earliest delivered row of each ``key``, across micro-batches and restarts, however many files
    one micro-batch reads. Rows without a key are one. Each micro-batch is first cut to one row a key;
    Spark's own de-duplication then drops the keys of earlier ones, with only those keys as state."""
    rows = with_delivery(stream)
    first = rows.repartition(key).mapInArrow(lambda batches: earliest_rows(batches, key), rows.schema)
    return first.dropDuplicates([key]).drop(DELIVERED)


def stream_dedupe_enrich(stream: DataFrame, key: str, enrich: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drop rows whose ``key`` was delivered before, in this or an earlier micro-batch, then enrich the
    rest with static lookups through stream-static joins."""
    return enrich(keep_earliest(stream, key))
