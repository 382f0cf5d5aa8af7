"""Spatial joins against a plain-Python point-in-polygon test over every (point, parcel) pair
whose boxes meet."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from addrforge.plans import parcel_jobs, register_jobs


def on_edge(px, py, a, b):
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return (cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"])
            and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]))


def inside(px, py, ring):
    n, hits = len(ring), 0
    for i in range(n):
        a, b = ring[i], ring[(i + 1) % n]
        if (a["y"] > py) != (b["y"] > py):
            x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
            hits += px < x_at
    return hits % 2 == 1


def boundary(px, py, ring):
    return any(on_edge(px, py, ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring)))


def contains(parts, px, py):
    for part in parts:
        shell, holes = part[0], part[1:]
        if (boundary(px, py, shell) or inside(px, py, shell)) and not any(
                inside(px, py, h) and not boundary(px, py, h) for h in holes):
            return True
    return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parcel_address_join(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    points = {r["house_id"]: (r["x"], r["y"]) for r in register_jobs.parse_point_text(spark, data_dir).collect()}
    parcels = []
    for p in pq.read_table(os.path.join(data_dir, "parcels.parquet")).to_pylist():
        xs = [v["x"] for part in p["geometry"]["parts"] for ring in part for v in ring]
        ys = [v["y"] for part in p["geometry"]["parts"] for ring in part for v in ring]
        parcels.append((p["parcel_id"], p["pid"], p["geometry"]["parts"], min(xs), max(xs), min(ys), max(ys)))
    want = Counter()
    for house, (x, y) in points.items():
        hits = [] if x is None else [(pid, num) for pid, num, parts, x0, x1, y0, y1 in parcels
                                     if x0 <= x <= x1 and y0 <= y <= y1 and contains(parts, x, y)]
        for pid, num in hits or [(None, None)]:
            want[(house, pid, num)] += 1
    got = Counter(tuple(r) for r in parcel_jobs.parcel_address_join(spark, data_dir).collect())
    assert got == want


def ring_sums(ring, ox, oy):
    """Signed area and first moments of a ring, relative to (ox, oy) for precision."""
    s = cx = cy = 0.0
    for i in range(len(ring)):
        a, b = ring[i], ring[(i + 1) % len(ring)]
        ax, ay, bx, by = a["x"] - ox, a["y"] - oy, b["x"] - ox, b["y"] - oy
        c = ax * by - bx * ay
        s, cx, cy = s + c, cx + (ax + bx) * c, cy + (ay + by) * c
    return s / 2, cx / 6, cy / 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parcel_centroids(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["parcel_id"]: (r["x"], r["y"], r["area"]) for r in parcel_jobs.parcel_centroids(spark, data_dir).collect()}
    for p in pq.read_table(os.path.join(data_dir, "parcels.parquet")).to_pylist():
        area = mx = my = 0.0
        origin = p["geometry"]["parts"][0][0][0]
        ox, oy = origin["x"], origin["y"]
        for part in p["geometry"]["parts"]:
            for k, ring in enumerate(part):
                a, cx, cy = ring_sums(ring, ox, oy)
                w = 1.0 if k == 0 else -1.0
                sign = 1.0 if a > 0 else -1.0 if a < 0 else 0.0
                area, mx, my = area + w * abs(a), mx + w * sign * cx, my + w * sign * cy
        x, y, got_area = got[p["parcel_id"]]
        assert got_area == pytest.approx(area, rel=1e-9, abs=1e-18)
        if area == 0:
            assert x is None and y is None
        else:
            assert x == pytest.approx(ox + mx / area, rel=1e-9) and y == pytest.approx(oy + my / area, rel=1e-9)


def _orient(a, b, c):
    v = (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])
    return (v > 0) - (v < 0)


def _on_segment(a, b, c):
    return min(a["x"], b["x"]) <= c["x"] <= max(a["x"], b["x"]) and min(a["y"], b["y"]) <= c["y"] <= max(a["y"], b["y"])


def segments_touch(a, b, c, d):
    o1, o2, o3, o4 = _orient(a, b, c), _orient(a, b, d), _orient(c, d, a), _orient(c, d, b)
    if o1 != o2 and o3 != o4:
        return True
    return ((o1 == 0 and _on_segment(a, b, c)) or (o2 == 0 and _on_segment(a, b, d))
            or (o3 == 0 and _on_segment(c, d, a)) or (o4 == 0 and _on_segment(c, d, b)))


def edges(parts):
    return [(r[i], r[(i + 1) % len(r)]) for part in parts for r in part for i in range(len(r))]


def intersects(pa, pb):
    ea, eb = edges(pa), edges(pb)
    if any(segments_touch(a, b, c, d) for a, b in ea for c, d in eb):
        return True
    return contains(pb, pa[0][0][0]["x"], pa[0][0][0]["y"]) or contains(pa, pb[0][0][0]["x"], pb[0][0][0]["y"])


def box(parts):
    xs = [v["x"] for part in parts for r in part for v in r]
    ys = [v["y"] for part in parts for r in part for v in r]
    return min(xs), max(xs), min(ys), max(ys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_building_parcel_join(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    parcels = [(p["parcel_id"], p["geometry"]["parts"], box(p["geometry"]["parts"]))
               for p in pq.read_table(os.path.join(data_dir, "parcels.parquet")).to_pylist()]
    want = {}
    for b in pq.read_table(os.path.join(data_dir, "buildings.parquet")).to_pylist():
        parts = b["geometry"]["parts"]
        x0, x1, y0, y1 = box(parts)
        hits = [pid for pid, pp, (a0, a1, c0, c1) in parcels
                if a0 <= x1 and x0 <= a1 and c0 <= y1 and y0 <= c1 and intersects(parts, pp)]
        want[b["building_id"]] = (min(hits) if hits else None, len(hits))
    got = {r["building_id"]: (r["parcel_id"], r["parcels"]) for r in parcel_jobs.building_parcel_join(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_parcels_parquet_round_trip(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    src = pq.read_table(os.path.join(data_dir, "parcels.parquet")).to_pylist()
    back = [r.asDict(recursive=True) for r in parcel_jobs.write_parcels_parquet(spark, data_dir).collect()]
    def by_id(r):
        return r["parcel_id"]
    assert sorted(back, key=by_id) == sorted(src, key=by_id)
