"""Jobs over a national census address list and its street network: locating addresses, geocoding
them by house-number ranges and bringing them to the standard schema. Jobs take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.functions.conform import join, join_array
from addrforge.functions.geometry import dms_to_degrees, with_line_point
from addrforge.functions.text import clean, is_blank, number_with_modifier, spaces_to_zeros, strip
from addrforge.operators import joins
from addrforge.session import scratch_dir
from addrforge.sources.geojson import write_geojson_points
from addrforge.tables import read_table

#: Species of address that are dwellings: private and shared ones.
DWELLINGS = ("1", "2")
LOCALITY_CODE_LENGTH = 9
POSTCODE_LENGTH = 8
#: Accuracy by the way an address was located; 5 (unknown) otherwise.
ACCURACY = {"gps": 1, "face": 4}


def _line(geometry: str = "geometry") -> Column:
    return F.get(F.get(F.col(f"{geometry}.parts"), 0), 0)


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_addresses").withColumn("sector", spaces_to_zeros("sector"))


def block_faces(segments: DataFrame) -> DataFrame:
    """``(face_key, line)``: the block face on each side of every segment that has a line."""
    sides = F.explode(F.array("left_face", "right_face")).alias("face_key")
    return segments.filter("geometry is not null").select(sides, _line().alias("line")).filter("face_key is not null")


def located(addresses: DataFrame, segments: DataFrame) -> DataFrame:
    """``addresses`` with ``face_key``, ``lon``, ``lat`` and ``located_by``: by the address's own fix
    (``gps``), else by the middle of its block face (``face``). A fix that cannot be read is
    ``malformed``: its address gets no location."""
    keyed = addresses.withColumn("face_key", F.concat("sector", "block", "face"))
    fix = F.struct(dms_to_degrees("lon_text").alias("x"), dms_to_degrees("lat_text").alias("y"))
    present = ~is_blank("lon_text") | ~is_blank("lat_text")
    return joins.locate_by_segment(keyed, present, fix, "face_key", block_faces(segments), "face_key", "line")


def locate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census addresses located by their own fix, else by the middle of their block face."""
    rows = located(_addresses(spark, data_dir), read_table(spark, data_dir, "street_segments"))
    return rows.select("address_id", "face_key", "lon", "lat", "located_by")


def conform_census_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census addresses in the standard schema, with type, notes, location and an accuracy that tells
    how each was located. Written as GeoJSON, one feature per line; unlocated addresses stay."""
    rows = located(_addresses(spark, data_dir), read_table(spark, data_dir, "street_segments"))
    places = read_table(spark, data_dir, "localities").select(
        F.col("locality_code").alias("_locality"), F.col("name").alias("_city"), F.col("region_code").alias("_region"))
    rows = rows.join(places, F.left("sector", F.lit(LOCALITY_CODE_LENGTH)) == F.col("_locality"), "left")
    number = F.nullif(clean("number"), F.lit("0"))
    pieces = F.flatten(F.transform("unit_parts", lambda p: F.array(clean(p["label"]), clean(p["value"]))))
    postcode = clean("postcode")
    conformed = rows.select(
        "address_id",
        clean(number_with_modifier(F.when(clean("modifier") == "KM", clean("number")).otherwise(number),
                                   clean("modifier"))).alias("number"),
        join([F.col("street_type"), F.col("street_title"), F.col("street_name")]).alias("street"),
        F.coalesce(join_array(F.filter(pieces, lambda p: p.isNotNull())), F.lit("")).alias("unit"),
        clean("_city").alias("city"),
        clean("_region").alias("region"),
        F.when((postcode != "") & (F.length(postcode) < POSTCODE_LENGTH), F.lpad(postcode, POSTCODE_LENGTH, "0"))
        .otherwise(postcode).alias("postcode"),
        F.when(clean("species").isin(*DWELLINGS), "residential").otherwise("").alias("addrtype"),
        clean("establishment").alias("notes"),
        F.when(F.col("located_by") == "gps", ACCURACY["gps"]).when(F.col("located_by") == "face", ACCURACY["face"])
        .otherwise(5).alias("accuracy"),
        "lon", "lat",
    )
    write_geojson_points(conformed, scratch_dir(spark, "census"))
    return conformed


# ---------------------------------------------------------------- geocoding by ranges

def _whole(c: str) -> Column:
    text = strip(c)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))


def numbered_sides(segments: DataFrame) -> DataFrame:
    """One row per side of a segment with a line, a face and whole house numbers at both ends.

    ``reach`` is the number of digits of the range's width, and ``slots`` holds the one or two slots
    of 10^reach numbers that the range touches. A house number lies in one slot of each reach, so
    numbers and ranges meet by equality, however wide a range is."""
    sides = segments.filter("geometry is not null").select(
        "segment_id", F.upper(strip("name")).alias("street"), _line().alias("line"),
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("side"), F.left(f"{side}_face", F.lit(LOCALITY_CODE_LENGTH)).alias("locality"),
                     _whole(f"from_{side}").alias("first"), _whole(f"to_{side}").alias("last"))
            for i, side in enumerate(("left", "right"))])).alias("s"),
    ).select("segment_id", "street", "line", "s.*").filter("locality is not null and first is not null and last is not null")
    width = F.abs(F.col("last") - F.col("first"))
    reached = sides.withColumn("reach", F.length(width.cast("string")))
    ends = F.array_distinct(F.array(_slot("first"), _slot("last")))
    return reached.withColumn("slot", F.explode(ends))


def _slot(number: str) -> Column:
    return F.floor(F.col(number) / F.pow(F.lit(10.0), F.col("reach")))


def geocode_numbers(addresses: DataFrame, segments: DataFrame) -> DataFrame:
    """Each address with the first segment (then left before right) of its street and locality whose
    range holds its number on the same odd or even side, and the point that far along the line."""
    street = strip(F.concat(F.coalesce("street_name", F.lit("")), F.lit(" "), F.coalesce("street_type", F.lit(""))))
    sides = numbered_sides(segments)
    reaches = sorted(r[0] for r in sides.select("reach").distinct().collect())  # at most 19, the digits of a long
    wanted = addresses.filter("modifier is null").select(
        "address_id", F.upper(street).alias("street"), F.left("sector", F.lit(LOCALITY_CODE_LENGTH)).alias("locality"),
        _whole("number").alias("n")).filter("n > 0")
    wanted = wanted.withColumn("reach", F.explode(F.array(*[F.lit(r) for r in reaches]).cast("array<int>")))
    met = wanted.withColumn("slot", _slot("n")).join(sides, ["street", "locality", "reach", "slot"])
    met = met.filter(F.col("n").between(F.least("first", "last"), F.greatest("first", "last"))
                     & (F.col("n") % 2 == F.col("first") % 2))
    part = F.when(F.col("first") == F.col("last"), 0.5).otherwise(
        (F.col("n") - F.col("first")) / (F.col("last") - F.col("first")))
    best = met.groupBy("address_id").agg(
        F.min_by(F.struct("segment_id", "line", part.alias("part")), F.struct("segment_id", "side")).alias("m"))
    placed = with_line_point(best.select("address_id", "m.*"), "line", "point", F.col("part"))
    return addresses.select("address_id").join(placed, "address_id", "left").select(
        "address_id", "segment_id", F.col("point.x").alias("lon"), F.col("point.y").alias("lat"),
        F.when(F.col("segment_id").isNull(), 5).otherwise(ACCURACY["face"]).alias("accuracy"))


def geocode_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census addresses placed along street segments by their house number."""
    return geocode_numbers(_addresses(spark, data_dir), read_table(spark, data_dir, "street_segments"))
