"""Projected coordinates agree with their reference SQL to a relative 1e-12."""

import math
import os

import duckdb

from addrforge.plans import register_jobs


def test_web_mercator_points_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW house_numbers AS SELECT * FROM read_parquet('{path}/house_numbers.parquet')")
        want = {r[0]: r[1:] for r in con.execute(register_jobs.WEB_MERCATOR_POINTS_SQL).fetchall()}
        got = {r[0]: tuple(r[1:]) for r in register_jobs.web_mercator_points(spark, path).collect()}
        assert got.keys() == want.keys()
        for k, vals in got.items():
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-6) for a, b in zip(vals, want[k]))


def test_dms_round_trip_within_rounding(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        points = {r["house_id"]: (r["x"], r["y"]) for r in register_jobs.parse_point_text(spark, path).collect()}
        got = {r["house_id"]: (r["lon"], r["lat"]) for r in register_jobs.dms_to_degrees(spark, path).collect()}
        assert got.keys() <= points.keys()
        for house, (lon, lat) in got.items():
            x, y = points[house]
            # seconds carry three decimals: half a millisecond of arc at most
            assert abs(lon - x) <= 0.0005 / 3600 + 1e-12 and abs(lat - y) <= 0.0005 / 3600 + 1e-12
        assert {h for h, (x, _) in points.items() if x is not None} == set(got)


def test_dms_text_examples(spark):
    from pyspark.sql import functions as F

    from addrforge.functions.geometry import dms_to_degrees

    df = spark.createDataFrame([("23 30 0 S",), ("46 37 30 O",), ("10 0 0 N",), ("5 30 0 L",), ("bad",), (None,)], "t string")
    got = [r[0] for r in df.select(dms_to_degrees(F.col("t"))).collect()]
    assert got == [-23.5, -46.625, 10.0, 5.5, None, None]
