"""The nearest point of each building against a comparison with all points."""

import math
import os
import random

import pytest

from addrforge.operators.nearest import nearest_points
from addrforge.plans import parcel_jobs, register_jobs
from addrforge.tables import read_table


def metres(a, b):
    (lon, lat), (x, y) = ([math.radians(v) for v in p] for p in (a, b))
    share = math.sin((y - lat) / 2) ** 2 + math.cos(lat) * math.cos(y) * math.sin((x - lon) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, share)))


def test_far_points_ties_poles_and_the_date_line(spark):
    r = random.Random(6)
    towns = [(r.uniform(-180, 180), r.uniform(-85, 85)) for _ in range(12)]
    points = [(f"p{i:04}", towns[i % 12][0] + r.gauss(0, 0.01), towns[i % 12][1] + r.gauss(0, 0.01)) for i in range(600)]
    points += [("a", 179.9999, 10.0), ("b", 0.0, 89.99), ("d", 5.0, 5.0), ("c", 5.0, 5.0), ("e", 5.0, 7.0), ("n", None, 1.0), ("m", float("nan"), 1.0)]
    queries = [(i, x + r.gauss(0, 0.02), y + r.gauss(0, 0.02)) for i, (_, x, y) in enumerate(points[:150])]
    queries += [(1000 + i, r.uniform(-180, 180), r.uniform(-90, 90)) for i in range(80)]
    queries += [(2000, -179.9999, 10.0), (2001, 180.0, 90.0), (2002, 5.0, 5.0), (2003, 5.0, 6.0), (2004, None, 0.0), (2000, -179.9999, 10.0)]
    found = nearest_points(spark.createDataFrame(queries, "q long, lon double, lat double"),
                           spark.createDataFrame(points, "p string, lon double, lat double"), "q", "p").collect()
    places = [(p, (x, y)) for p, x, y in points if x is not None and x == x]
    expected = {q: min((metres((x, y), at), p) for p, at in places) for q, x, y in queries if x is not None}
    assert len(found) == len(expected)
    for r in found:
        best, point = expected[r.q]
        assert r.metres == pytest.approx(best, abs=1e-3)
        assert r.p == point or metres(*[next((x, y) for k, x, y in rows if k == key) for rows, key in ((queries, r.q), (points, r.p))]) < best + 1e-6
    assert next(r.p for r in found if r.q == 2002) == "c"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buildings_get_their_nearest_address(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = parcel_jobs.reverse_geocode_buildings(spark, data_dir).collect()
    buildings = parcel_jobs.with_area_centroid(read_table(spark, data_dir, "buildings"), "geometry", "c").select("building_id", "c.x", "c.y").collect()
    points = [(r.house_id, (r.x, r.y)) for r in register_jobs.parse_point_text(spark, data_dir).collect() if r.x is not None]
    houses = {r.house_id: (r.number, r.street_name) for r in register_jobs.enrich_house_streets(spark, data_dir).join(
        register_jobs.house_number_sentinels(spark, data_dir), "house_id").collect()}
    assert len(found) == len(buildings)
    at = {b.building_id: (b.x, b.y) for b in buildings}
    for r in random.Random(1).sample(found, min(len(found), 150)):
        if at[r.building_id][0] is None:
            assert (r.house_id, r.metres) == (None, None)
            continue
        best, house = min((metres(at[r.building_id], p), h) for h, p in points)
        assert r.metres == pytest.approx(best, abs=1e-3)
        assert (r.number, r.street) == houses[r.house_id] and (r.house_id == house or abs(metres(at[r.building_id], dict(points)[r.house_id]) - best) < 1e-6)
