"""Column functions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from addrforge.functions import text as tx
from addrforge.functions.geometry import gml_position


def test_house_number_styles(spark):
    df = spark.createDataFrame(
        [("12", "14", None, "", "", "", "3", "", "A", "KM", "7", " 12 ", "B"),
         ("12", None, "9", " ", "2", "", "", "", "", "SN", None, "5", None),
         (None, None, "9", "5", None, "1402", "7", "b", "", "", "", None, "C"),
         (None, None, None, None, None, None, None, None, None, None, None, None, None)],
        "f string, l string, lot string, s string, e string, c string, o string, x string, y string, "
        "m string, mn string, n string, sfx string")
    got = [tuple(r) for r in df.select(
        tx.number_range(F.col("f"), F.col("l"), F.col("lot")), tx.number_from_to(F.col("s"), F.col("e")),
        tx.conscription_number(F.col("c"), F.col("o"), F.col("x")), tx.number_with_modifier(F.col("mn"), F.col("m")),
        tx.number_with_suffix(F.col("n"), F.col("sfx"))).collect()]
    assert got == [("12-14", None, None, "KM 7", " 12 B"),
                   ("12", None, None, "S/N", "5"),
                   ("LOT 9", "5", "1402/7b", "", None),
                   (None, None, None, None, None)]


def test_codes(spark):
    df = spark.createDataFrame([("63000010",), ("123456",), ("6310010",), ("35 0012",), (None,), ("AB",)], "c string")
    got = [tuple(r) for r in df.select(tx.area_code(F.col("c")), tx.spaces_to_zeros(F.col("c")),
                                       tx.zero_pad(F.col("c"), 5)).collect()]
    assert got == [("6300100", "63000010", "63000010"), ("0123456", "123456", "123456"),
                   ("6310010", "6310010", "6310010"), ("35 0012", "3500012", "35 0012"),
                   (None, None, None), ("00000AB", "AB", "AB")]


def test_gml_position(spark):
    df = spark.createDataFrame(
        [("412345.5 5654321.25", "urn:ogc:def:crs:EPSG::25833", False),
         ("52.1 13.4 40", "EPSG:4326", True),
         ("x y", "EPSG:4326", False), (None, None, False),
         ("1 2", "http://www.opengis.net/def/crs/EPSG/0/3035", False)], "p string, s string, w boolean")
    got = [r[0] for r in df.select(gml_position(F.col("p"), F.col("s"), F.col("w"))).collect()]
    assert tuple(got[0]) == (412345.5, 5654321.25, 25833)
    assert tuple(got[1]) == (13.4, 52.1, 4326)
    assert got[2] is None and got[3] is None
    assert tuple(got[4]) == (1.0, 2.0, 3035)
