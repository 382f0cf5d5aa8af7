"""Streams keep the earliest delivery of each key."""

import pyarrow as pa
import pyarrow.parquet as pq

from addrforge.streaming import ingest


def test_earliest_rows_of_many_batches():
    n = 120_000
    rows = pa.table({"unit": [None if i % 1000 == 7 else str(i % 1000) for i in range(n)], "row": range(n),
                     ingest.DELIVERED: [f"{(i + n // 2) % n:020d}" for i in range(n)]})
    kept = pa.Table.from_batches(ingest.earliest_rows(iter(rows.to_batches(max_chunksize=7_000)), "unit"))
    first = range(n // 2, n // 2 + 1000)
    assert sorted(kept["row"].to_pylist()) == list(first)
    assert kept["unit"].null_count == 1
    assert list(ingest.earliest_rows(iter([]), "unit")) == []


def test_seen_keys_are_kept_by_built_in_deduplication(spark, tmp_path):
    inbox, output, checkpoint = (str(tmp_path / name) for name in ("inbox", "output", "checkpoint"))
    (tmp_path / "inbox").mkdir()
    for file, units in (("a", ["u1", "u2", "u1"]), ("b", ["u2", "u3", None, None])):
        pq.write_table(pa.table({"unit": units, "row": [f"{file}{i}" for i in range(len(units))]}), f"{inbox}/{file}.parquet")
        schema = spark.read.parquet(f"{inbox}/a.parquet").schema
        kept = ingest.keep_earliest(ingest.file_stream(spark, inbox, schema), "unit")
        assert "Deduplicate" in kept._jdf.queryExecution().analyzed().toString()
        ingest.append_until_drained(kept, output, checkpoint)
    assert {tuple(r) for r in spark.read.parquet(output).collect()} == {("u1", "a0"), ("u2", "a1"), ("u3", "b1"), (None, "b2")}
