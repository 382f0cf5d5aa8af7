"""Layer conforms, map tiles, number styles, area names, grids and the spreadsheet export."""

import json
import os

import pyarrow.parquet as pq
import pytest
from addrforge.operators.layers import conform_layer, conform_value
from addrforge.plans import conform_jobs, feature_jobs, layer_jobs
from addrforge.sources.geojson import write_geojson_features


def test_parcels_keep_every_row_and_vertex(spark, sf_dir):
    want = {r["parcel_id"]: r for r in pq.read_table(os.path.join(sf_dir, "parcels.parquet")).to_pylist()}
    got = [r.asDict(recursive=True) for r in layer_jobs.conform_parcels(spark, sf_dir).collect()]
    assert len(got) == len(want)
    assert all(r["geometry"] == want[r["parcel_id"]]["geometry"] for r in got)
    assert all(r["pid"] == (want[r["parcel_id"]]["pid"] or "").strip() for r in got)


def test_a_parcel_conform_must_name_the_parcel_number(spark):
    with pytest.raises(ValueError, match="pid"):
        conform_layer(spark.createDataFrame([(1,)], "pid int"), "parcels", {"format": "geojson"})


def test_written_features_hold_the_full_geometry(spark, tmp_path):
    ring = [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 0.0, "y": 1.5}, {"x": 0.0, "y": 0.0}]
    flat = [[p["x"], p["y"]] for p in ring]
    rows = [("a", ("Polygon", 4326, [[ring]])), ("b", ("MultiPolygon", 4326, [[ring], [ring, ring]])),
            ("c", ("LineString", 4326, [[ring]])), (None, None)]
    df = spark.createDataFrame(rows, "id string, geometry struct<type: string, srid: int, parts: array<array<array<struct<x: double, y: double>>>>>")
    write_geojson_features(df, str(tmp_path / "out"), ["id"])
    features = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "out")).collect()]
    shapes = {f["properties"]["id"]: f["geometry"] and f["geometry"]["coordinates"] for f in features}
    assert shapes == {"a": [flat], "b": [[flat], [flat, flat]], "c": flat, None: None}


def test_conform_values_of_each_function(spark):
    df = spark.createDataFrame([(" 12 Main St Apt 4 ", "35", "Apt 4", None)], "a string, speed string, u string, none string")
    cases = [
        ("a", "12 Main St Apt 4"), (["speed", "none", "u"], "35 Apt 4"),
        ({"function": "prefixed_number", "field": "a"}, "12"),
        ({"function": "postfixed_street", "field": "a", "may_contain_units": True}, "Main St"),
        ({"function": "postfixed_unit", "field": "a"}, "Apt 4"),
        ({"function": "remove_postfix", "field": "a", "field_to_remove": "u"}, "12 Main St"),
        ({"function": "regexp", "field": "a", "pattern": "^[0-9]+(.*) St"}, "Main"),
        ({"function": "format", "fields": ["speed", "none", "u"], "format": "$1-$2/$3"}, "35/Apt 4"),
        ({"function": "first_non_empty", "fields": ["none", "speed"]}, "35"),
        ({"function": "get", "field": "a", "index": 1}, "Main"),
        ({"function": "map", "field": "speed", "mapping": {"35": "x"}}, "x"),
        ({"function": "mph_to_kph", "field": "speed"}, "56"), ({"function": "constant", "value": "k"}, "k"),
    ]
    got = df.select(*[conform_value(spec).alias(str(i)) for i, (spec, _) in enumerate(cases)]).first()
    assert list(got) == [want for _, want in cases]


def test_tiles_add_up_at_every_zoom(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("a", 180.0, -85.05112878), ("b", -180.0, 85.05112878), ("b", 0.0, 0.0),
                                    ("b", 10.0, 89.0), ("c", None, None)], "source_path string, lon double, lat double")
    rows = conform_jobs.tile_counts(points).collect()
    totals = {z: sum(r["addresses"] for r in rows if r["z"] == z) for z in range(15)}
    assert totals == dict.fromkeys(range(15), 4)
    assert [tuple(r) for r in rows if r["z"] == 0] == [(0, 0, 0, 4, 2)]
    assert {(r["x"], r["y"]): r["sources"] for r in rows if r["z"] == 1} == {(0, 0): 1, (1, 1): 2}


def test_spreadsheet_export_returns_values_exactly(spark, tmp_path):
    values = [' pad ', '007', 'NaN', 'say "hi", now', 'two\nlines', 'cr\r\nlf', 'back\\slash"', '東京', '', None]
    rows = [(i, "s", {"PLZ": v, "Z_I_P": "later", "Other": "x"}) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "feature_id long, source_path string, props map<string,string>").write.parquet(
        str(tmp_path / "source_features.parquet"))
    got = {r["feature_id"]: r for r in feature_jobs.harmonized_csv_export(spark, str(tmp_path)).collect()}
    assert [got[i]["postcode"] for i in range(len(values))] == [v or "" for v in values]
    assert got[0]["address"] == "" and len(got) == len(values)


def test_number_styles(spark, tmp_path):
    props = [("12", "18", None), ("", "7", "b"), ("1024", "7", "b"), ("5", " ", "c"), (None, None, None), ("0", "00", "")]
    rows = [(i, dict(zip(("NUM", "SUB", "SUFFIX"), p))) for i, p in enumerate(props)]
    spark.createDataFrame(rows, "feature_id long, props map<string,string>").write.parquet(str(tmp_path / "source_features.parquet"))
    got = sorted(map(tuple, feature_jobs.national_number_styles(spark, str(tmp_path)).collect()))
    assert got == [(0, "12-18", "12/18"), (1, "LOT 7", ""), (2, "1024-7", "1024/7b"), (3, "5", "5"), (4, "", ""), (5, "0-00", "0/00")]


def test_collections_read_back_equal_the_conformed_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    written = conform_jobs.write_geojson_collections(spark, folder)
    direct = conform_jobs.conformed_addresses(spark, folder).select(*written.columns)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, direct.collect()))
