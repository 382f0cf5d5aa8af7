"""Jobs over inputs that arrive in shapes the register tables do not carry: delta-encoded
building outlines, comma-separated address lines, census notes and stored assessor pages. Each takes the input DataFrame (and the lookup
tables it needs) and returns the result; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrforge.functions.geometry import all_vertices, bbox, decode_delta_rings
from addrforge.operators.cleaning import promote_block_lot, split_comma_address
from addrforge.operators.joins import resolve_references
from addrforge.session import spread
from addrforge.sources.pages import first_line, with_labeled_fields


def decoded_outlines(shapes: DataFrame, key: str = "building_id", text: str = "shape") -> DataFrame:
    """Building outlines decoded from delta-encoded pixel rings, with their kind, ring and
    vertex counts and bounding box; outlines with no usable ring keep a null geometry."""
    g = decode_delta_rings(F.col(text))
    out = spread(shapes).select(key, g.alias("geometry"))
    box = bbox(F.col("geometry"))
    return out.select(
        key, "geometry", F.col("geometry.type").alias("type"),
        F.size(F.col("geometry.parts")).alias("rings"),
        F.size(all_vertices("geometry")).alias("vertices"),
        box["x_min"].alias("lon_min"), box["y_min"].alias("lat_min"),
        box["x_max"].alias("lon_max"), box["y_max"].alias("lat_max"))


def split_comma_lines(lines: DataFrame) -> DataFrame:
    """City, street and house parts of comma-separated address lines."""
    return lines.withColumn("parts", split_comma_address(F.col("line"))).select("feature_id", "line", "parts.*")


def promote_notes(records: DataFrame) -> DataFrame:
    """House numbers with pure superblock, block and lot notes moved into them."""
    number, notes = promote_block_lot(F.col("number"), F.col("notes"))
    return records.select("feature_id", F.col("number").alias("number_before"), F.col("notes").alias("notes_before"),
                          number.alias("number"), notes.alias("notes"))


def extract_page_fields(pages: DataFrame, address_label: str = "Property Address") -> DataFrame:
    """Attribute maps from stored assessor pages, with the address's first line pulled out;
    pages that report no record give no row."""
    out = with_labeled_fields(spread(pages).select("page_id", "html")).filter(F.col("fields").isNotNull())
    return out.select("page_id", "fields", first_line(F.col("fields")[address_label]).alias("address"),
                      F.size("fields").alias("labels"))


def resolve_address_links(records: DataFrame, entities: DataFrame) -> DataFrame:
    """Street names and postcodes of address records that link to street and postal entities
    of their own file by ``#id``; the first link of each kind wins."""
    resolved = resolve_references(records, ["house_id"], "refs", entities, ["street", "postal"])
    return resolved.select("file", "house_id", "street", F.col("postal").alias("postcode"))
