"""The smallest convex area around the points of each group.

Points pass through in order of x and y, and only the corners found so far are held, so a group may
have any number of points. Groups are first cut into parts, whose corners alone meet in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of each group that are looked at on their own.
PARTS = 32

Point = tuple[float, float]


def turn(a: Point, b: Point, c: Point) -> int:
    """1 if the way from ``a`` over ``b`` to ``c`` turns left, -1 if right, 0 if it is straight. Where
    rounding could decide, exact fractions do."""
    left, right = (b[0] - a[0]) * (c[1] - a[1]), (b[1] - a[1]) * (c[0] - a[0])
    cross = left - right
    if abs(cross) <= 1e-14 * (abs(left) + abs(right)):
        ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
        cross = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return (cross > 0) - (cross < 0)


def corners(points: Iterable[Point]) -> list[Point]:
    """Corners of the area around sorted points, counter-clockwise from the first point."""
    below: list[Point] = []
    above: list[Point] = []
    for point in points:
        if below and below[-1] == point:
            continue
        for chain, side in ((below, 1), (above, -1)):
            while len(chain) > 1 and turn(chain[-2], chain[-1], point) != side:
                chain.pop()
            chain.append(point)
    return below + above[-2:0:-1]


def area(ring: list[Point]) -> float:
    """Size of an area by its corners, relative to the first for precision."""
    if len(ring) < 3:
        return 0.0
    x0, y0 = ring[0]
    moved = [(x - x0, y - y0) for x, y in ring]
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(moved, moved[1:])) / 2


def _groups(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list[Point]]]:
    """Each group's corners, for rows in order of the group's columns, x and y."""
    rows = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
    row = next(rows, None)
    while row is not None:
        group = row[:-2]

        def own() -> Iterator[Point]:
            nonlocal row
            while row is not None and row[:-2] == group:
                yield row[-2:]
                row = next(rows, None)

        yield group, corners(own())


def convex_areas(points: DataFrame, key: str) -> DataFrame:
    """``(key, corners, area)`` for the points (``x`` and ``y``) of each ``key``. Corners are points of the
    group, counter-clockwise from the smallest x and then y; none lies on a line between others. One place
    gives one corner, places in one line give two, both without area. Points without x or y are left out,
    and so are groups without any other; a null key is a group."""
    typ = points.schema[key].dataType.simpleString()
    arrow = points.select(key).limit(0).toArrow().schema.field(0).type
    known = points.select(key, (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y")).filter("x is not null and y is not null")
    cut = known.withColumn("part", F.pmod(F.xxhash64("x", "y"), F.lit(PARTS))).repartition(key, "part").sortWithinPartitions(key, "part", "x", "y")

    def outer(parts):
        for (group, _), ring in _groups(parts):
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(ring), arrow), *(pa.array([p[i] for p in ring], pa.float64()) for i in (0, 1))],
                                             names=[key, "x", "y"])

    def whole(parts):
        for (group,), ring in _groups(parts):
            yield pa.RecordBatch.from_pylist([{key: group, "corners": [{"x": x, "y": y} for x, y in ring], "area": area(ring)}], schema=pa.schema([
                (key, arrow), ("corners", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))), ("area", pa.float64())]))

    left = cut.select(key, "part", "x", "y").mapInArrow(outer, f"{key} {typ}, x double, y double")
    return left.repartition(key).sortWithinPartitions(key, "x", "y").mapInArrow(
        whole, f"{key} {typ}, corners array<struct<x:double,y:double>>, area double")
