"""Convex areas of point groups against a search over all pairs of points."""

import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from addrforge.operators.hulls import convex_areas
from addrforge.plans import register_jobs
from addrforge.tables import read_table


def plain(points):
    """Corners as the points that start an edge with no point to its right and none farther along."""
    points = sorted(set(points))
    if len(points) < 2:
        return points
    exact = [tuple(map(Fraction, p)) for p in points]
    at, ring = 0, []
    while not ring or at:
        ring.append(points[at])
        best = None
        for i, c in enumerate(exact):
            if i == at:
                continue
            a = exact[at]
            if best is None:
                best = i
                continue
            b = exact[best]
            cross = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
            if cross < 0 or cross == 0 and (c[0] - a[0]) ** 2 + (c[1] - a[1]) ** 2 > (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2:
                best = i
        at = best
    return ring


def size(ring):
    return float(sum(Fraction(a[0]) * Fraction(b[1]) - Fraction(b[0]) * Fraction(a[1]) for a, b in zip(ring, ring[1:] + ring[:1])) / 2) if len(ring) > 2 else 0.0


def test_areas_of_odd_groups(spark):
    r = random.Random(8)
    groups = {"grid": [(x * 0.1, y * 0.1) for x in range(6) for y in range(6)], "one": [(1.0, 2.0)] * 5, "line": [(i * 0.25, i * 0.5) for i in range(9)],
              "upright": [(1.0, float(i)) for i in range(4)], "cloud": [(r.gauss(0, 1), r.gauss(0, 1)) for _ in range(500)], None: [(0.0, 0.0), (-0.0, 0.0), (1.0, 0.0), (0.0, 1.0)]}
    rows = [(key, x, y, 1) for key, points in groups.items() for x, y in points] + [("one", None, 1.0, 1), ("none", None, None, 1)]
    r.shuffle(rows)
    found = {row.k: row for row in convex_areas(spark.createDataFrame(rows, "k string, x double, y double, area int"), "k").collect()}
    assert found.keys() == groups.keys()
    for key, points in groups.items():
        ring = plain([(x + 0.0, y) for x, y in points])
        assert [tuple(p) for p in found[key].corners] == ring
        assert found[key].area == pytest.approx(size(ring), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_postcode_areas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    codes = {r.house_id: r.postcode for r in read_table(spark, data_dir, "house_numbers").select("house_id", "postcode").collect()}
    points, addresses = defaultdict(list), Counter(codes.values())
    for r in register_jobs.parse_point_text(spark, data_dir).collect():
        if r.x is not None:
            points[codes[r.house_id]].append((r.x, r.y))
    found = register_jobs.postcode_areas(spark, data_dir).collect()
    assert sorted(r.postcode for r in found) == sorted(addresses)
    for r in found:
        ring = plain(points[r.postcode])
        assert (r.addresses, r.located, [tuple(p) for p in r.corners]) == (addresses[r.postcode], len(points[r.postcode]), ring)
        assert math.isclose(r.area, size(ring), rel_tol=1e-9, abs_tol=1e-15)
