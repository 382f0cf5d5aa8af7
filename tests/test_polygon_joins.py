"""Polygon joins with shapes of very different sizes on both sides, against all pairs of boxes."""

import random

from addrforge.operators.spatial import polygons_intersecting

SCHEMA = "struct<type:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"


def rectangle(x, y, width, height):
    corners = [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]
    return ("Polygon", 4326, [[[(float(a), float(b)) for a, b in corners]]])


def test_shapes_of_all_sizes_meet(spark):
    r = random.Random(3)
    def side(n):
        small = [(r.randrange(-60, 60), r.randrange(-60, 60), r.randint(1, 2), r.randint(1, 2)) for _ in range(n)]
        large = [(r.randrange(-90, 30), r.randrange(-90, 30), r.randint(1, 90), r.randint(20, 90)) for _ in range(12)]
        return small + large + [(-500_000, -400_000, 1_000_000, 900_000), (-70, 3, 400_000, 1), small[0]]
    left, right = side(150), side(250)
    frames = [spark.createDataFrame([(i, rectangle(*box)) for i, box in enumerate(boxes)] + [(-1, None)], f"{name} int, {name}_shape {SCHEMA}")
              for name, boxes in (("a", left), ("b", right))]
    found = polygons_intersecting(frames[0], "a_shape", frames[1], "b_shape", cell=1.0)
    assert found.columns == ["a", "b"]
    assert sorted(map(tuple, found.collect())) == [
        (i, j) for i, (x, y, w, h) in enumerate(left) for j, (u, v, s, t) in enumerate(right)
        if x <= u + s and u <= x + w and y <= v + t and v <= y + h]
    assert polygons_intersecting(frames[0].limit(0), "a_shape", frames[1], "b_shape").count() == 0
