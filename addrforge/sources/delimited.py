"""Line-oriented text sources: delimited files with preambles, fixed-width census lines and
JSON-lines logs.

All readers return text columns exactly as delivered (no type inference), so leading zeros,
padding inside quotes and placeholder text like ``NaN`` survive to the conform, which decides
what a value means. Files are split across tasks the normal way; the only per-file state a
preamble needs (the position of a line inside its file) comes from the scan's file metadata.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FILE = "_metadata.file_path"
_BLOCK = "_metadata.file_block_start"


def _with_line_numbers(raw: DataFrame) -> DataFrame:
    """Adds ``_file`` and, for lines of a file's first split, ``_line`` (0-based position in the
    file); later splits get a null ``_line``. A file's first split is read by one task in file
    order, and ``monotonically_increasing_id`` counts consecutively inside a task, so the
    position is the distance to the smallest id of that file. Only the first splits feed the
    small per-file aggregate."""
    tagged = raw.select("*", F.col(_FILE).alias("_file"), F.col(_BLOCK).alias("_block"),
                        F.monotonically_increasing_id().alias("_row"))
    starts = (tagged.filter(F.col("_block") == 0).groupBy("_file")
              .agg(F.min("_row").alias("_first_row")))
    # one row per file: small enough to broadcast for any realistic number of files
    return (tagged.join(F.broadcast(starts), "_file", "left")
            .withColumn("_line", F.when(F.col("_block") == 0, F.col("_row") - F.col("_first_row")))
            .drop("_row", "_first_row", "_block"))


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", headers: int = 1,
                   skiplines: int = 0, encoding: str = "UTF-8", quote: str = '"') -> DataFrame:
    """Delimited text files as string columns.

    ``skiplines`` leading lines of every file are dropped first (preambles, or a second header
    row); of the lines left, line ``headers`` (1-based) names the columns and data starts after
    it. ``headers=-1`` means the files carry no names: columns are called ``COLUMN1``,
    ``COLUMN2``, ... and data starts right after the skipped lines. Quotes are doubled to escape
    them. Every value is text; empty fields read as ``''``."""
    def reader(width: int):
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
        return (spark.read.schema(schema).option("sep", sep).option("quote", quote).option("escape", quote)
                .option("encoding", encoding).option("header", "false")
                .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                .option("mode", "PERMISSIVE"))

    header_line = skiplines + headers - 1 if headers > 0 else None
    first_data = header_line + 1 if header_line is not None else skiplines
    # the names come from one file's header line, as Spark's own CSV header option does; a
    # limit on a single-file scan reads only the file's first lines
    files = spark.read.text(paths).inputFiles()
    if not files:
        raise ValueError(f"no files at {paths}")
    probe_line = header_line if header_line is not None else skiplines
    lines = spark.read.text(sorted(files)[0]).limit(probe_line + 1).collect()
    widest = max((line[0].count(sep) for line in lines), default=0) + 1
    head = reader(widest).csv(sorted(files)[0]).limit(probe_line + 1).collect()
    if len(head) <= probe_line:
        raise ValueError(f"{sorted(files)[0]} has no line {probe_line + 1}")
    probe = list(head[probe_line])
    width = max([i + 1 for i, v in enumerate(probe) if v is not None] or [1])
    if header_line is not None:
        names = [v if v not in (None, "") else f"COLUMN{i + 1}" for i, v in enumerate(probe[:width])]
    else:
        names = [f"COLUMN{i + 1}" for i in range(width)]
    raw = reader(width).csv(paths)
    numbered = _with_line_numbers(raw)
    keep = F.col("_line").isNull() | (F.col("_line") >= first_data)
    return numbered.filter(keep).select(
        *[F.coalesce(F.col(f"_c{i}"), F.lit("")).alias(n) for i, n in enumerate(names)]
    )


def read_fixed_width(spark: SparkSession, paths: str | Sequence[str],
                     layout: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Fixed-width lines sliced by ``(name, start, length)`` with 1-based starts; each field is
    stripped of surrounding blanks, so an all-blank field reads as ``''``."""
    raw = spark.read.text(paths)
    return raw.select(*[F.trim(F.substring("value", start, length)).alias(name)
                        for name, start, length in layout])


def read_json_lines(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str,
                    drop_malformed: bool = True) -> DataFrame:
    """JSON-lines files with an explicit schema. Malformed lines (a log cut off mid-write, say)
    are skipped when ``drop_malformed`` is set, otherwise they fail the read."""
    mode = "DROPMALFORMED" if drop_malformed else "FAILFAST"
    return spark.read.schema(schema).option("mode", mode).json(paths)


def null_to_empty(*cols: str) -> list[Column]:
    """Columns with null replaced by ``''``, for text sinks that cannot tell them apart."""
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]
