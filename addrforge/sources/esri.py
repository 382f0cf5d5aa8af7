"""ESRI JSON feature files: ``features[].attributes`` with point or ring geometry.

Rings of all polygon parts come in one list; shells and holes are told apart by winding
(shells clockwise) and regrouped into parts with built-in array functions, in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrforge.functions.geometry import rings_to_geometry, xy_rings


def read_esri_json(spark: SparkSession, paths: str | Sequence[str], attributes: T.StructType | str,
                   default_srid: int = 4326, multi_line: bool = True) -> DataFrame:
    """One row per feature: the ``attributes`` (typed by the given schema), ``x``/``y`` for point
    features and ``geometry`` for ring features. The SRID comes from the file's
    ``spatialReference`` (latest wkid first), else ``default_srid``. Files are usually
    pretty-printed documents, read one per task (``multi_line``)."""
    attr_type = attributes if isinstance(attributes, T.StructType) else T.StructType.fromDDL(attributes)
    schema = T.StructType([
        T.StructField("spatialReference", T.StructType([
            T.StructField("wkid", T.LongType()), T.StructField("latestWkid", T.LongType())])),
        T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("attributes", attr_type),
            T.StructField("geometry", T.StructType([
                T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
                T.StructField("rings", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
            ])),
        ]))),
    ])
    docs = spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(paths)
    srid = F.coalesce(F.col("spatialReference.latestWkid"), F.col("spatialReference.wkid"),
                      F.lit(default_srid)).cast("int")
    features = docs.select(srid.alias("_srid"), F.explode("features").alias("f"))
    return features.select(
        "f.attributes.*",
        F.col("f.geometry.x").alias("x"),
        F.col("f.geometry.y").alias("y"),
        rings_to_geometry(xy_rings(F.col("f.geometry.rings")), F.col("_srid")).alias("geometry"),
    )
