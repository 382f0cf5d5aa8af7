"""XML and GML address records.

Spark's XML source splits files on the row tag, so a large national file is read by many tasks.
The schema is always given: inference would turn house numbers like ``007`` into integers and a
single repeated node into a scalar in one file and an array in another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_xml_features(spark: SparkSession, paths: str | Sequence[str], row_tag: str,
                      schema: T.StructType | str, attribute_prefix: str = "_") -> DataFrame:
    """One row per ``row_tag`` element. Attributes become ``<prefix><name>`` columns, child
    elements become columns, repeated children declared as arrays keep document order, and
    absent elements are null. Element text is kept as written (no trimming beyond XML's own)."""
    return (spark.read.format("xml").schema(schema)
            .option("rowTag", row_tag).option("attributePrefix", attribute_prefix)
            .option("ignoreSurroundingSpaces", "true").option("mode", "PERMISSIVE")
            .load(paths))
