"""CSV output for downstream consumers that need a byte-order mark or compressed parts.

Rows are formatted by Spark (``to_csv``: quoting, escaping, nested values as compact JSON)
and each task writes one part with its own header line, prefixed by a UTF-8 byte-order mark
when asked, so parts stay independent and are written in parallel."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"


def _field(c: str, dtype: T.DataType):
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(c))
    return F.col(c).cast("string")


def csv_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One CSV line per row (``line``): values quoted when they hold the separator, a quote or
    a line break, nested values as compact JSON, null as an empty field."""
    values = F.struct(*[_field(f.name, f.dataType).alias(f.name) for f in df.schema.fields])
    return df.select(F.to_csv(values, {"sep": sep, "quote": '"', "escape": '"', "emptyValue": '""',
                                       "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false"}).alias("line"))


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool = False, compression: str | None = None) -> None:
    """Write ``df`` as CSV parts under ``path``, each with a header line (and a byte-order mark
    when ``bom``), optionally compressed with a Hadoop codec (``gzip``, ``bzip2``, ``deflate``)."""
    header = sep.join(f'"{c}"' if sep in c or '"' in c else c for c in df.columns)
    prefix = (BOM if bom else "") + header

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"line": [prefix]})
        yield from batches
    lines = csv_lines(df, sep).mapInPandas(with_header, "line string")
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_csv(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """The files of :func:`write_csv` as text columns, with '' for missing values. Values come back
    exactly, line breaks included."""
    raw = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).csv(
        path, sep=sep, header=True, quote='"', escape='"', multiLine=True, encoding="UTF-8",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
