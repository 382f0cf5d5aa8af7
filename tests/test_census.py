"""Census addresses and street segments: locations and ranges against a plain-Python reading."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from addrforge.plans import census_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows_of(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def point_along(line, part):
    """The point at ``part`` of a line's length."""
    steps = [math.dist((a["x"], a["y"]), (b["x"], b["y"])) for a, b in zip(line, line[1:])]
    left = sum(steps) * part
    for a, b, step in zip(line, line[1:], steps):
        if step > 0 and left <= step:
            return a["x"] + (b["x"] - a["x"]) * left / step, a["y"] + (b["y"] - a["y"]) * left / step
        left -= step
    return line[-1]["x"], line[-1]["y"]


def near(row, point):
    return math.isclose(row["lon"], point[0], abs_tol=1e-9) and math.isclose(row["lat"], point[1], abs_tol=1e-9)


def whole(text):
    text = (text or "").strip()
    return int(text) if text.isascii() and text.isdigit() else None


def test_geocoding_matches_every_segment_in_turn(spark, folder):
    sides = defaultdict(list)
    for s in rows_of(folder, "street_segments"):
        for i, side in enumerate(("left", "right")):
            first, last = whole(s[f"from_{side}"]), whole(s[f"to_{side}"])
            if s["geometry"] and s[f"{side}_face"] and first is not None and last is not None:
                key = (s["name"].strip().upper(), s[f"{side}_face"][:9])
                sides[key].append((s["segment_id"], i, first, last, s["geometry"]["parts"][0][0]))
    got = {r["address_id"]: r for r in census_jobs.geocode_by_range(spark, folder).collect()}
    addresses = rows_of(folder, "census_addresses")
    assert len(got) == len(addresses)
    found = 0
    for a in addresses:
        n = whole(a["number"]) if a["modifier"] is None else None
        key = (f"{a['street_name'] or ''} {a['street_type'] or ''}".strip().upper(), a["sector"][:9].replace(" ", "0"))
        hits = [s for s in sides[key] if n and min(s[2:4]) <= n <= max(s[2:4]) and n % 2 == s[2] % 2]
        row = got[a["address_id"]]
        if not hits:
            assert (row["segment_id"], row["lon"], row["lat"], row["accuracy"]) == (None, None, None, 5)
            continue
        segment, _, first, last, line = min(hits, key=lambda s: s[:2])
        assert (row["segment_id"], row["accuracy"]) == (segment, 4)
        assert near(row, point_along(line, 0.5 if first == last else (n - first) / (last - first)))
        found += 1
    assert found


def test_conformed_addresses_and_their_locations(spark, folder):
    faces = {}
    for s in rows_of(folder, "street_segments"):
        if s["geometry"]:
            faces |= {s[f]: s["geometry"]["parts"][0][0] for f in ("left_face", "right_face") if s[f]}
    places = {p["locality_code"]: p for p in rows_of(folder, "localities")}
    got = {r["address_id"]: r for r in census_jobs.conform_census_addresses(spark, folder).collect()}
    addresses = rows_of(folder, "census_addresses")
    assert len(got) == len(addresses)
    for a in addresses:
        row = got[a["address_id"]]
        number = (a["number"] or "").strip()
        expected = {"KM": f"KM {number}".strip(), "SN": "S/N"}.get(a["modifier"], "" if number == "0" else number)
        unit = [t.strip() for p in a["unit_parts"] or [] if p for t in (p["label"], p["value"]) if t and t.strip()]
        sector = a["sector"].replace(" ", "0")
        place = places.get(sector[:9], {"name": "", "region_code": ""})
        assert (row["number"], row["unit"]) == (expected, " ".join(unit))
        assert (row["city"], row["region"]) == (place["name"] or "", place["region_code"] or "")
        assert row["postcode"] == a["postcode"].strip().rjust(8, "0") or not a["postcode"].strip()
        has_fix = any((a[c] or "").strip() for c in ("lat_text", "lon_text"))
        line = faces.get(sector + a["block"] + a["face"])
        if has_fix:
            assert row["accuracy"] == (1 if row["lon"] is not None else 5)
        elif line:
            assert row["accuracy"] == 4 and near(row, point_along(line, 0.5))
        else:
            assert (row["accuracy"], row["lon"], row["lat"]) == (5, None, None)


def test_wide_and_reversed_ranges(spark):
    line = {"type": "LineString", "srid": 4326, "parts": [[[{"x": 0.0, "y": 0.0}, {"x": 10.0, "y": 0.0}]]]}
    segments = spark.createDataFrame(
        [(1, "Long Road", "1" * 21, None, "1000001", "1", None, None, line),
         (2, "Long Road", "1" * 21, "1" * 21, "7", "7", "8", "8", line), (3, "Long Road", "1" * 21, None, "x", "9", None, None, line)],
        "segment_id long, name string, left_face string, right_face string, from_left string, to_left string, "
        "from_right string, to_right string, geometry struct<type: string, srid: int, parts: array<array<array<struct<x: double, y: double>>>>>")
    addresses = spark.createDataFrame(
        [(1, "500001"), (2, "7"), (3, "8"), (4, "10"), (5, "0"), (6, None), (7, "9" * 40)], "address_id long, number string").selectExpr(
        "*", "'Long' street_name", "'Road' street_type", "repeat('1', 15) sector", "cast(null as string) modifier")
    got = {r["address_id"]: (r["segment_id"], r["lon"]) for r in census_jobs.geocode_numbers(addresses, segments).collect()}
    assert got.pop(2) == (1, pytest.approx(9.99994))
    assert got == {1: (1, 5.0), 3: (2, 5.0), 4: (None, None), 5: (None, None), 6: (None, None), 7: (None, None)}
