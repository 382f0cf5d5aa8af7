"""Jobs that bring parcels, buildings and street segments to the standard layer schemas and write
them as GeoJSON, one feature per line. Jobs take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from addrforge.operators.layers import LAYER_ATTRIBUTES, conform_layer
from addrforge.session import scratch_dir
from addrforge.sources.geojson import write_geojson_features
from addrforge.tables import read_table

PARCEL_CONFORM = {"format": "geojson", "pid": "pid"}
BUILDING_CONFORM = {"format": "geojson", "id": "building_id", "height": "height"}
CENTERLINE_CONFORM = {
    "format": "geojson",
    "id": "segment_id",
    "name": "name",
    "classification": {
        "function": "map", "field": "road_class", "else": "unclassified",
        "mapping": {"HWY": "motorway", "ART": "primary", "COL": "secondary", "LOC": "residential", "ALY": "service"},
    },
    "oneway": {"function": "map", "field": "direction", "mapping": {"F": "yes", "T": "reverse"}, "else": "no"},
    "speed": {"function": "mph_to_kph", "field": "speed_mph"},
    "surface": {
        "function": "map", "field": "surface",
        "mapping": {"asphalt": "paved", "concrete": "paved", "gravel": "unpaved", "dirt": "unpaved"},
    },
    "addr_from_left": "from_left", "addr_to_left": "to_left",
    "addr_from_right": "from_right", "addr_to_right": "to_right",
    "zip_left": "zip_left", "zip_right": "zip_right",
}


def _conform_table(spark: SparkSession, data_dir: str, table: str, layer: str, conform: dict, key: str) -> DataFrame:
    rows = conform_layer(read_table(spark, data_dir, table), layer, conform, keep=(key,))
    write_geojson_features(rows, scratch_dir(spark, layer), LAYER_ATTRIBUTES[layer])
    return rows


def conform_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with their parcel number; those without one stay, with ''."""
    return _conform_table(spark, data_dir, "parcels", "parcels", PARCEL_CONFORM, "parcel_id")


def conform_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building footprints with id and height in metres (null if unknown)."""
    return _conform_table(spark, data_dir, "buildings", "buildings", BUILDING_CONFORM, "building_id")


def conform_centerlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street segments with road class, direction, speed in km/h, surface and the house numbers and
    postcodes at both ends of each side."""
    return _conform_table(spark, data_dir, "street_segments", "centerlines", CENTERLINE_CONFORM, "segment_id")
