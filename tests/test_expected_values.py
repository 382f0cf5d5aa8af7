"""Jobs against plain-Python computations of the same result over the sample tables."""

import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from addrforge.plans import feature_jobs, layer_jobs, parcel_jobs, register_jobs
from tests.compare import assert_same_rows
from tests.test_spatial import boundary, contains


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def table(data_dir):
    return lambda name: pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


POINT = re.compile(r"\s*point\s*\(\s*([-+]?[\d.]+(?:e[-+]?\d+)?)\s+([-+]?[\d.]+(?:e[-+]?\d+)?)\s*\)\s*", re.I)


def point(text):
    found = POINT.fullmatch(text or "")
    return tuple(map(float, found.groups())) if found else None


def box(parts):
    xs, ys = ([v[a] for part in parts for ring in part for v in ring] for a in "xy")
    return min(xs), min(ys), max(xs), max(ys)


def test_valid_geometry(spark, data_dir, table):
    expected = {}
    for f in table("source_features"):
        text = " ".join((f["geom_wkt"] or "").split()).upper()
        kind = re.fullmatch(r"(POINT|POLYGON) ?(\(.*\))", text)
        pairs = [p.split() for p in re.sub(r"[()]", "", kind[2]).split(",")] if kind else []
        try:
            finite = all(len(p) == 2 and all(map(math.isfinite, map(float, p))) for p in pairs)
        except ValueError:
            finite = False
        if pairs and finite:
            expected[f["feature_id"]] = (kind[1].capitalize(), len(pairs))
    assert {r[0]: tuple(r[1:]) for r in feature_jobs.drop_invalid_geometry(spark, data_dir).collect()} == expected


def test_web_mercator_features(spark, data_dir, table):
    expected = {}
    for f in table("source_features"):
        at = point(f["geom_wkt"])
        if f["srs"] == "EPSG:3857" and re.match(r"\s*point", f["geom_wkt"] or "", re.I):
            expected[f["feature_id"]] = at and (math.degrees(at[0] / 6378137), math.degrees(2 * math.atan(math.exp(at[1] / 6378137)) - math.pi / 2))
    found = {r.feature_id: r for r in feature_jobs.reproject_features(spark, data_dir).collect()}
    assert expected.keys() == found.keys()
    for key, at in expected.items():
        assert (found[key].lon, found[key].lat) == (pytest.approx(at, abs=1e-9) if at else (None, None))


def test_what_addresses_lie_on(spark, data_dir, table):
    shapes = {name: [(s[key], s.get("pid"), s["geometry"]["parts"], box(s["geometry"]["parts"])) for s in table(name)]
              for name, key in (("parcels", "parcel_id"), ("buildings", "building_id"))}
    grades, first, report = [], {}, defaultdict(Counter)
    for h in table("house_numbers"):
        at = point(h["point_wkt"])
        on = {name: [(key, pid) for key, pid, parts, (x0, y0, x1, y1) in some if at and x0 <= at[0] <= x1 and y0 <= at[1] <= y1 and contains(parts, *at)]
              for name, some in shapes.items()}
        building, parcel = (min((key for key, _ in on[name]), default=None) for name in ("buildings", "parcels"))
        grades.append((h["house_id"], 1 if building is not None else 2 if parcel is not None else 5, building, parcel))
        for key, pid in on["parcels"]:
            first.setdefault((key, pid), []).append((h["house_id"], h["number_text"]))
        number = h["number_text"].strip()
        report[h["municipality_code"]].update({
            "total": 1, "with_number": number.lower() not in ("", "0", "n/a"), "with_point": at is not None, "in_parcel": parcel is not None, "no_location": at is None})
    assert_same_rows(parcel_jobs.grade_address_accuracy(spark, data_dir).collect(), grades, "grades")
    assert_same_rows(parcel_jobs.parcel_first_address(spark, data_dir).collect(),
                     [(*key, *min(houses), len(houses)) for key, houses in first.items()], "first addresses")
    names = ("total", "with_number", "with_point", "in_parcel", "no_location")
    assert_same_rows(parcel_jobs.geocode_report(spark, data_dir).collect(),
                     [(code, *(int(n[k]) for k in names), n["with_point"] / n["total"] * 100) for code, n in report.items()], "report")


def test_points_inside_buildings(spark, data_dir, table):
    parts = {b["building_id"]: b["geometry"]["parts"] for b in table("buildings")}
    found = parcel_jobs.building_interior_points(spark, data_dir).collect()
    assert sorted(r.building_id for r in found) == sorted(parts)
    for r in found:
        assert contains(parts[r.building_id], r.x, r.y)
        assert not any(boundary(r.x, r.y, ring) for part in parts[r.building_id] for ring in part)


def test_parcel_lines_and_gaps(spark, data_dir, table):
    parcels = table("parcels")
    middles = []
    for p in parcels:
        line = [(v["x"], v["y"]) for v in p["geometry"]["parts"][0][0]]
        length = sum(map(math.dist, line, line[1:]))
        left = length / 2
        for a, b in zip(line, line[1:]):
            if math.dist(a, b) >= left and math.dist(a, b):
                middles.append((p["parcel_id"], a[0] + (b[0] - a[0]) * left / math.dist(a, b), a[1] + (b[1] - a[1]) * left / math.dist(a, b), length))
                break
            left -= math.dist(a, b)
    assert_same_rows(parcel_jobs.parcel_edge_midpoints(spark, data_dir).collect(), middles, "midpoints")
    boxes = [box(p["geometry"]["parts"]) for p in parcels]
    gaps, end = [], None
    for low, high in sorted((b[1], b[3]) for b in boxes):
        if end is not None and low > end:
            gaps.append((end, low, low - end, (low + end) / 2, min(b[0] for b in boxes), max(b[2] for b in boxes)))
        end = high if end is None else max(end, high)
    assert gaps
    assert_same_rows(parcel_jobs.latitude_gaps(spark, data_dir).collect(), gaps, "gaps")


def test_buildings_keep_their_footprints(spark, data_dir, table):
    flat = lambda g: (g["type"], g["srid"], json.dumps([[[(v["x"], v["y"]) for v in ring] for ring in part] for part in g["parts"]]))
    expected = [(b["building_id"], str(b["building_id"]), b["height"], *flat(b["geometry"])) for b in table("buildings")]
    found = [(r.building_id, r.id, r.height, *flat(r.geometry.asDict(True))) for r in layer_jobs.conform_buildings(spark, data_dir).collect()]
    assert_same_rows(found, expected, "buildings")


def test_sample_holds_all_that_it_refers_to(spark, data_dir, table):
    versions = table("unit_versions")
    units = set(sorted({v["unit_id"] for v in versions})[:300])
    houses = [h for h in table("house_numbers") if h["house_id"] in {v["house_id"] for v in versions if v["unit_id"] in units}]
    codes = {(h["municipality_code"], h["street_code"]) for h in houses}
    expected = {("unit", u) for u in units} | {("house", h["house_id"]) for h in houses} | {
        ("street", "/".join(codes_of)) for codes_of in {(s["municipality_code"], s["street_code"]) for s in table("streets")} & codes}
    found = register_jobs.register_sample(spark, data_dir, 300).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
