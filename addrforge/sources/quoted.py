"""Delimited files whose quoted values hold line breaks, read by many tasks per file.

Whether a line begins a record depends on how many quotes stand before it in its file. Each split
counts its own, and the counts of earlier splits are added, so no file is read by one task alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def quoted_records(spark: SparkSession, paths: str | Sequence[str], skiplines: int = 0, quote: str = '"') -> DataFrame:
    """One row per record: ``file``, ``block`` (start of the split in which the record begins),
    ``number`` (from 1, within that split), ``leads`` (whether it is the first of its file) and
    ``record``, its text with all inner line breaks.

    ``skiplines`` leading lines of every file are left out, with any quotes in them; they must begin
    in the file's first split. Blank lines
    between records are no records, but count in ``number``. A quote that is never closed makes one
    record of all that follows it in the file."""
    in_split = Window.partitionBy("file", "block").orderBy("row")
    before = in_split.rowsBetween(Window.unboundedPreceding, -1)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))
    lines = (lines.withColumn("line", F.row_number().over(in_split)).filter((F.col("block") > 0) | (F.col("line") > skiplines))
             .withColumn("quotes", quotes).withColumn("earlier", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2))

    # a row per split: whether it begins inside quotes, and where a record begins that it goes on with
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "block").agg(
                  F.sum("quotes").alias("quotes"), F.count_if(F.col("earlier") == 0).alias("even"), F.count_if(F.col("earlier") == 1).alias("odd"))
              .withColumn("inside", F.coalesce(F.sum("quotes").over(in_file), F.lit(0)) % 2)
              .withColumn("begun", F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd")))
              .withColumn("open", F.last(F.when(F.col("begun") > 0, F.struct("block", F.col("begun").alias("number"))), ignorenulls=True).over(in_file))
              .withColumn("top", F.min(F.when(F.col("begun") > 0, F.col("block"))).over(Window.partitionBy("file")))
              .select("file", "block", "inside", "open", "top"))
    begins = F.when(F.col("earlier") == F.col("inside"), 1).otherwise(0)
    placed = lines.join(splits, ["file", "block"]).withColumn("number", F.sum(begins).over(in_split))
    home = F.when(F.col("number") > 0, F.struct("block", "number")).otherwise(F.col("open"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "row", "value"))), lambda x: x["value"]), "\n")
    return (placed.withColumn("home", home).groupBy("file", "top", "home").agg(text.alias("record"))
            .select("file", "home.block", "home.number", ((F.col("home.block") == F.col("top")) & (F.col("home.number") == 1)).alias("leads"),
                    F.regexp_replace("record", "\r$", "").alias("record"))
            .filter("record != ''"))


def read_quoted(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", skiplines: int = 0, quote: str = '"') -> DataFrame:
    """Delimited UTF-8 files as string columns, named by the first line after ``skiplines``.

    Values in quotes may hold line breaks, separators and doubled quotes. Every value is text, and
    what is missing or empty reads as ``''``. All files share the column names of the first one,
    which is read once more for them."""
    options = {"sep": sep, "quote": quote, "escape": quote, "multiLine": "true", "mode": "PERMISSIVE"}
    files = sorted(spark.read.text(paths).inputFiles())
    if not files:
        raise ValueError(f"no files at {paths}")
    first = quoted_records(spark, files[0], skiplines, quote).filter("leads").first()
    if first is None:
        raise ValueError(f"{files[0]} has no line {skiplines + 1}")

    def parsed(records: DataFrame, width: int) -> DataFrame:
        schema = ", ".join(f"c{i} string" for i in range(width))
        return records.select(F.from_csv("record", schema, options).alias("r"))

    header = spark.createDataFrame([(first["record"],)], "record string")
    names = [name for name in parsed(header, first["record"].count(sep) + 1).first()["r"] if name is not None]
    rows = quoted_records(spark, paths, skiplines, quote).filter("not leads")
    return parsed(rows, len(names)).select(
        *[F.coalesce(F.col(f"r.c{i}"), F.lit("")).alias(name) for i, name in enumerate(names)])
