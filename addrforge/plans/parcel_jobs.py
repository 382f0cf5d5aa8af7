"""Parcel and building jobs: spatial joins with address points, centroids, interior points,
extents, latitude gaps, boundary midpoints and geometry round trips.

Geometry is planar over the stored degrees. Jobs take ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.functions.geometry import bbox, ring_edges, with_area_centroid
from addrforge.functions.geometry import with_line_point, wkt_point
from addrforge.operators.nearest import nearest_points
from addrforge.operators.spatial import points_in_polygons, polygons_intersecting
from addrforge.operators.windows import interval_gaps, merge_intervals
from addrforge.plans import register_jobs
from addrforge.plans.register_jobs import house_number
from addrforge.session import scratch_dir, spread
from addrforge.tables import read_table


def _house_points(spark, data_dir) -> DataFrame:
    pt = wkt_point(F.col("point_wkt"))
    return read_table(spark, data_dir, "house_numbers").select(
        "house_id", "municipality_code", "number_text", pt["x"].alias("x"), pt["y"].alias("y"))


def _parcels(spark, data_dir) -> DataFrame:
    return spread(read_table(spark, data_dir, "parcels"))


def address_parcel_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(house, parcel) pairs where the house point lies in the parcel, boundaries included."""
    points = _house_points(spark, data_dir).select("house_id", "number_text", "x", "y")
    parcels = _parcels(spark, data_dir).select("parcel_id", "pid", "geometry")
    return points_in_polygons(points, "x", "y", parcels, "geometry")


def parcel_address_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house with every parcel its point lies in (boundaries included); houses with no
    point or no parcel keep one row with nulls."""
    matches = address_parcel_matches(spark, data_dir).select("house_id", "parcel_id", "pid")
    houses = read_table(spark, data_dir, "house_numbers").select("house_id")
    return houses.join(matches, "house_id", "left").select("house_id", "parcel_id", "pid")


def parcel_first_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel with at least one address point: the smallest matching house id, its number
    text and the number of matching houses."""
    matches = address_parcel_matches(spark, data_dir)
    return matches.groupBy("parcel_id", "pid").agg(
        F.min(F.struct("house_id", "number_text")).alias("h"), F.count("*").alias("houses")
    ).select("parcel_id", "pid", F.col("h.house_id").alias("house_id"), F.col("h.number_text").alias("number_text"),
             "houses")


def geocode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality: houses, and how many have a usable number, a point, a point inside a
    parcel, or no location at all."""
    houses = _house_points(spark, data_dir)
    in_parcel = address_parcel_matches(spark, data_dir).select("house_id").distinct().withColumn("_in", F.lit(True))
    joined = houses.join(in_parcel, "house_id", "left")
    has_point = F.col("x").isNotNull()
    out = joined.groupBy("municipality_code").agg(
        F.count("*").alias("total"),
        F.count(house_number("number_text")).alias("with_number"),
        F.count_if(has_point).alias("with_point"),
        F.count_if(F.coalesce(F.col("_in"), F.lit(False))).alias("in_parcel"),
        F.count_if(~has_point).alias("no_location"),
    )
    return out.select("municipality_code", *[F.col(c).cast("long") for c in
                                             ("total", "with_number", "with_point", "in_parcel", "no_location")],
                      (F.col("with_point") * 100.0 / F.col("total")).alias("pct_point"))


def building_parcel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building with the smallest id of the parcels it intersects and how many it
    intersects (null and 0 when none)."""
    buildings = spread(read_table(spark, data_dir, "buildings")).select("building_id", F.col("geometry").alias("bgeom"))
    parcels = _parcels(spark, data_dir).select("parcel_id", "geometry")
    pairs = polygons_intersecting(buildings, "bgeom", parcels, "geometry")
    agg = pairs.groupBy("building_id").agg(F.min("parcel_id").alias("parcel_id"), F.count("*").alias("parcels"))
    return read_table(spark, data_dir, "buildings").select("building_id").join(agg, "building_id", "left").select(
        "building_id", "parcel_id", F.coalesce("parcels", F.lit(0)).cast("long").alias("parcels"))


def grade_address_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each register address graded by what its point lies on: 1 for a building, else 2 for a parcel,
    else 5; with the smallest id of each kind."""
    points = _house_points(spark, data_dir).select("house_id", "x", "y")
    houses = points.select("house_id")
    for table, key in (("buildings", "building_id"), ("parcels", "parcel_id")):
        shapes = spread(read_table(spark, data_dir, table)).select(key, "geometry")
        on = points_in_polygons(points, "x", "y", shapes, "geometry").groupBy("house_id").agg(F.min(key).alias(key))
        houses = houses.join(on, "house_id", "left")
    grade = F.when(F.col("building_id").isNotNull(), 1).when(F.col("parcel_id").isNotNull(), 2).otherwise(5)
    return houses.select("house_id", grade.alias("accuracy"), "building_id", "parcel_id")


def reverse_geocode_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building with the nearest address of the register, from its area centroid, and the distance.
    A footprint without area has none."""
    buildings = spread(read_table(spark, data_dir, "buildings")).select("building_id", "geometry")
    centres = with_area_centroid(buildings, "geometry", "c").select("building_id", F.col("c.x").alias("lon"), F.col("c.y").alias("lat"))
    points = _house_points(spark, data_dir).select("house_id", F.col("x").alias("lon"), F.col("y").alias("lat"))
    found = nearest_points(centres, points, "building_id", "house_id")
    houses = register_jobs.enrich_house_streets(spark, data_dir).join(register_jobs.house_number_sentinels(spark, data_dir), "house_id")
    named = found.join(houses.select("house_id", "number", F.col("street_name").alias("street")), "house_id", "left")
    return centres.select("building_id").join(named, "building_id", "left").select("building_id", "house_id", "number", "street", "metres")


def with_interior_point(df: DataFrame, geometry: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<x,y>``: a point strictly inside the geometry's first part.

    A horizontal scan line is placed halfway between two consecutive distinct vertex heights
    near the middle (so it passes through no vertex); its crossings with the part's rings,
    sorted, pair up into inside spans, and the midpoint of the widest span is returned."""
    part = F.get(F.col(geometry)["parts"], 0)
    staged = df.withColumn("_ip_ys", F.array_sort(F.array_distinct(F.transform(F.flatten(part), lambda p: p["y"])))) \
        .withColumn("_ip_edges", F.flatten(F.transform(part, ring_edges)))
    ys = F.col("_ip_ys")
    j = F.floor((F.size(ys) - 2) / 2).cast("int")
    staged = staged.withColumn("_ip_y", (F.get(ys, j) + F.get(ys, j + 1)) / 2)
    yl = F.col("_ip_y")
    crossing = F.filter(F.col("_ip_edges"), lambda e: (e["ay"] > yl) != (e["by"] > yl))
    xs = F.array_sort(F.transform(crossing, lambda e: e["ax"] + (yl - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])))
    staged = staged.withColumn("_ip_xs", xs)
    xsc = F.col("_ip_xs")
    spans = F.transform(F.sequence(F.lit(0), F.greatest(F.floor(F.size(xsc) / 2).cast("int") - 1, F.lit(0))),
                        lambda i: F.struct(F.get(xsc, 2 * i).alias("a"), F.get(xsc, 2 * i + 1).alias("b")))
    staged = staged.withColumn("_ip_spans", spans)
    sp = F.col("_ip_spans")
    widest = F.aggregate(sp, F.get(sp, 0), lambda acc, s: F.when((s["b"] - s["a"]) > (acc["b"] - acc["a"]), s).otherwise(acc))
    return staged.withColumn(out, F.when(F.size(xsc) >= 2, F.struct(
        ((widest["a"] + widest["b"]) / 2).alias("x"), yl.alias("y")))).drop(
        "_ip_ys", "_ip_edges", "_ip_y", "_ip_xs", "_ip_spans")


def building_interior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A point guaranteed to lie strictly inside each building footprint."""
    b = spread(read_table(spark, data_dir, "buildings")).select("building_id", "geometry")
    return with_interior_point(b, "geometry", "p").select("building_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def parcel_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area centroid and area of each parcel (holes subtract, parts combine)."""
    p = _parcels(spark, data_dir).select("parcel_id", "geometry")
    return with_area_centroid(p, "geometry", "c").select(
        "parcel_id", F.col("c.x").alias("x"), F.col("c.y").alias("y"), F.col("c.area").alias("area"))


def parcel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box per parcel, plus one row (parcel_id null) for the whole layer."""
    p = read_table(spark, data_dir, "parcels").select("parcel_id", bbox(F.col("geometry")).alias("b"))
    per = p.select("parcel_id", "b.x_min", "b.y_min", "b.x_max", "b.y_max")
    total = per.agg(F.min("x_min").alias("x_min"), F.min("y_min").alias("y_min"),
                    F.max("x_max").alias("x_max"), F.max("y_max").alias("y_max")).select(
        F.lit(None).cast("long").alias("parcel_id"), "x_min", "y_min", "x_max", "y_max")
    return per.unionByName(total)


def latitude_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude bands no parcel crosses: parcel y-intervals are merged where they overlap or
    touch, the gaps between merged runs are reported with a box over the layer's x extent."""
    p = read_table(spark, data_dir, "parcels").select(bbox(F.col("geometry")).alias("b"))
    intervals = p.select(F.col("b.y_min").alias("lo"), F.col("b.y_max").alias("hi"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    merged = merge_intervals(intervals, "lo", "hi", buckets=parts)
    gaps = interval_gaps(merged, "lo", "hi")
    x_min, x_max = p.agg(F.min("b.x_min"), F.max("b.x_max")).first()
    return gaps.select(
        F.col("gap_lo").alias("y_min"), F.col("gap_hi").alias("y_max"),
        (F.col("gap_hi") - F.col("gap_lo")).alias("height"), ((F.col("gap_lo") + F.col("gap_hi")) / 2).alias("y_mid"),
        F.lit(x_min).cast("double").alias("x_min"), F.lit(x_max).cast("double").alias("x_max"))


def parcel_edge_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point halfway along each parcel's outer boundary (first part, first ring, stored
    vertex order) by planar length, and that length."""
    p = _parcels(spark, data_dir).select("parcel_id", F.get(F.get(F.col("geometry")["parts"], 0), 0).alias("line"))
    return with_line_point(p, "line", "m").select(
        "parcel_id", F.col("m.x").alias("x"), F.col("m.y").alias("y"), F.col("m.length").alias("length"))


def write_parcels_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all parcels, nested geometry included, as a Parquet folder and read it back."""
    out = scratch_dir(spark, "parcels_parquet")
    read_table(spark, data_dir, "parcels").select(
        "parcel_id", "pid", "municipality_code", "area_text", "geometry").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)



# ---------------------------------------------------------------- reference SQL (DuckDB)

PARCEL_EXTENT_SQL = """
WITH v AS (SELECT parcel_id, unnest(flatten(flatten(geometry.parts))) AS p FROM parcels)
SELECT parcel_id, min(p.x) AS x_min, min(p.y) AS y_min, max(p.x) AS x_max, max(p.y) AS y_max
FROM v GROUP BY GROUPING SETS ((parcel_id), ())
"""
