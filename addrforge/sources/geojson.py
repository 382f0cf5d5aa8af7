"""GeoJSON readers and writers.

The standard output of a conform run is line-delimited GeoJSON: one Feature per line, written
in parallel by every task. Input GeoJSON arrives either the same way or as FeatureCollection
files; the reader accepts both in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrforge.operators.conform import ADDRESS_ATTRIBUTES

#: First and last line of a FeatureCollection file.
COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
COLLECTION_TAIL = "]}"

_POINT_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.StructType(
        [T.StructField("feature_id", T.LongType())]
        + [T.StructField(a, T.StringType()) for a in ADDRESS_ATTRIBUTES]
        + [T.StructField("accuracy", T.IntegerType())]
    )),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])


def point_feature_json(properties: Sequence[str], x: str = "lon", y: str = "lat") -> Column:
    """A GeoJSON Feature as JSON text; null coordinates give a null geometry."""
    geometry = F.when(
        F.col(x).isNotNull() & F.col(y).isNotNull(),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(x), F.col(y)).alias("coordinates")),
    )
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(*properties).alias("properties"),
                       geometry.alias("geometry"))
    return F.to_json(feature)


def write_geojson_points(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one Feature per line, in one folder per value of ``partition_by``."""
    part = list(partition_by)
    props = [c for c in df.columns if c not in ("lon", "lat", *part)]
    writer = df.select(*part, point_feature_json(props).alias("value")).write.mode("overwrite")
    if part:
        writer = writer.partitionBy(*part)
    writer.text(path)


def read_geojson_points(spark: SparkSession, path: str,
                        partition_cols: Sequence[str] = ("source_path", "layer_name")) -> DataFrame:
    """Read conformed point features written by :func:`write_geojson_points`."""
    schema = T.StructType(list(_POINT_FEATURE.fields) + [T.StructField(c, T.StringType()) for c in partition_cols])
    raw = spark.read.schema(schema).json(path)
    return raw.select(
        *partition_cols,
        "properties.*",
        F.get(F.col("geometry.coordinates"), 0).alias("lon"),
        F.get(F.col("geometry.coordinates"), 1).alias("lat"),
    )


_DOC = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])
_FEATURE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StringType()),
])
_GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.StringType()),
])


def read_geojson(spark: SparkSession, paths: str | Sequence[str], whole_files: bool = False) -> DataFrame:
    """Features from GeoJSON files, whether FeatureCollections or one Feature per line.

    Returns the feature ``id`` (as text, null if absent), ``props`` (property values as text), ``geom_type``, ``geometry_json`` and ``x``,
    ``y`` for points (null for other kinds). Coordinates are kept as raw JSON first and typed
    per geometry kind, so points and polygons can share a file. Line-delimited files split
    across tasks; ``whole_files`` reads pretty-printed collections, one task per file."""
    raw = spark.read.text(paths, wholetext=whole_files)
    doc = F.from_json("value", _DOC)
    features = raw.filter(F.trim("value") != "").select(
        F.explode(
            F.when(doc["type"] == "FeatureCollection", doc["features"]).otherwise(F.array(F.col("value")))
        ).alias("f")
    )
    f = F.from_json("f", _FEATURE)
    g = F.from_json(f["geometry"], _GEOMETRY)
    point = F.from_json(g["coordinates"], "array<double>")
    is_point = g["type"] == "Point"
    return features.select(
        f["id"].alias("id"),
        f["properties"].alias("props"),
        g["type"].alias("geom_type"),
        f["geometry"].alias("geometry_json"),
        F.when(is_point, F.get(point, 0)).alias("x"),
        F.when(is_point, F.get(point, 1)).alias("y"),
    )


def geometry_json(geometry: Column) -> Column:
    """A stored Polygon, MultiPolygon or LineString as GeoJSON text, every vertex in stored order;
    null stays null."""
    parts = F.transform(geometry["parts"], lambda rings: F.transform(
        rings, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))))
    first = F.get(parts, 0)
    coordinates = (F.when(geometry["type"] == "MultiPolygon", F.to_json(parts))
                   .when(geometry["type"] == "Polygon", F.to_json(first))
                   .otherwise(F.to_json(F.get(first, 0))))
    return F.concat(F.lit('{"type":"'), geometry["type"], F.lit('","coordinates":'), coordinates, F.lit("}"))


def write_geojson_features(df: DataFrame, path: str, properties: Sequence[str], geometry: str = "geometry") -> None:
    """Write one Feature per line with its full geometry (null where there is none)."""
    values = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    shape = F.coalesce(geometry_json(F.col(geometry)), F.lit("null"))
    line = F.concat(F.lit('{"type":"Feature","properties":'), values, F.lit(',"geometry":'), shape, F.lit("}"))
    df.select(line.alias("value")).write.text(path)


def write_geojson_collections(df: DataFrame, path: str, by: str, order: str, x: str = "lon", y: str = "lat") -> None:
    """Write one FeatureCollection file for each value of ``by``, its features in the order of the
    unique column ``order``.

    A collection is written line by line, one feature each, as the sorted rows stream by: a task holds
    no collection in memory, however large."""
    at = Window.partitionBy("_by").orderBy("_order")
    feature = point_feature_json([c for c in df.columns if c not in (x, y)], x, y)
    lines = df.select(F.col(by).alias("_by"), F.col(order).alias("_order"), feature.alias("_feature")).withColumns({
        "_head": F.when(F.row_number().over(at) == 1, COLLECTION_HEAD + "\n").otherwise(""),
        "_tail": F.when(F.lead("_order").over(at).isNull(), "\n" + COLLECTION_TAIL).otherwise(","),
    })
    lines.select("_by", F.concat("_head", "_feature", "_tail").alias("value")).write.partitionBy("_by").text(path)


def read_geojson_collections(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Point features from the files of :func:`write_geojson_collections`, properties by ``schema``.
    As each line holds one feature, large files are read by many tasks."""
    feature = f"struct<properties: struct<{schema}>, geometry: struct<coordinates: array<double>>>"
    lines = spark.read.text(path).filter(~F.col("value").isin(COLLECTION_HEAD, COLLECTION_TAIL))
    f = F.from_json(F.regexp_replace("value", ",$", ""), feature)
    return lines.select(f.alias("f")).select(
        "f.properties.*",
        F.get(F.col("f.geometry.coordinates"), 0).alias("lon"),
        F.get(F.col("f.geometry.coordinates"), 1).alias("lat"),
    )
