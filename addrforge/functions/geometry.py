"""Geometry as nested arrays, and the planar computations address jobs need.

A geometry column is ``struct<type string, srid int, parts array<array<array<struct<x double,
y double>>>>>``: parts, then rings (the first ring of a part is its shell, later rings are
holes), then vertices. Points travel as plain ``x``/``y`` double columns.

Everything here is a built-in Spark expression, mostly higher-order functions over the vertex
arrays, so the work stays in the JVM and scales with the partitions of the geometry table.
Coordinates are treated as planar unless a function says otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrforge.functions.text import NUMBER_TOKEN

EARTH_RADIUS = 6378137.0  # spherical web Mercator radius, metres
TILE_SIZE = 256  # pixels per tile edge in web map tile space

GEOMETRY_TYPE = (
    "struct<type:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"
)

_POINT_RE = rf"(?i)^\s*POINT\s*\(\s*({NUMBER_TOKEN})\s+({NUMBER_TOKEN})\s*\)\s*$"
_POLYGON_BODY_RE = r"(?is)^\s*POLYGON\s*\((.*)\)\s*$"
_RING_RE = r"\(([^()]*)\)"
_PAIR_RE = rf"^\s*({NUMBER_TOKEN})\s+({NUMBER_TOKEN})\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(value: Column | float) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` evaluated once. A lambda that mentions a
    computed array directly re-evaluates it for every element it visits; binding it to a lambda
    variable first keeps the work linear."""
    return F.get(F.transform(F.array(value), body), 0)


# ---------------------------------------------------------------- WKT

def wkt_point(text: Column | str) -> Column:
    """``struct<x,y>`` for WKT 'POINT (x y)' text (any case and spacing), else null."""
    t = _c(text)
    ok = t.rlike(_POINT_RE)
    return F.when(
        ok,
        F.struct(
            F.regexp_extract(t, _POINT_RE, 1).cast("double").alias("x"),
            F.regexp_extract(t, _POINT_RE, 2).cast("double").alias("y"),
        ),
    )


def wkt_polygon_rings(text: Column | str) -> Column:
    """Rings of WKT 'POLYGON ((x y, ...), (...))' text as arrays of points; null when any
    coordinate pair is malformed or the text is not a polygon. The ring texts are split once
    and bound to a lambda variable, so validation and parsing share them."""
    t = _c(text)
    body = F.regexp_extract(t, _POLYGON_BODY_RE, 1)
    split_rings = F.transform(F.regexp_extract_all(body, F.lit(_RING_RE), 1), lambda r: F.split(r, ","))

    def parse(pairs: Column) -> Column:
        all_ok = F.forall(pairs, lambda ring: (F.size(ring) > 0) & F.forall(ring, lambda p: p.rlike(_PAIR_RE)))
        rings = F.transform(
            pairs,
            lambda ring: F.transform(
                ring,
                lambda p: F.struct(
                    F.regexp_extract(p, _PAIR_RE, 1).cast("double").alias("x"),
                    F.regexp_extract(p, _PAIR_RE, 2).cast("double").alias("y"),
                ),
            ),
        )
        return F.when((F.size(pairs) > 0) & all_ok, rings)
    return F.when(t.rlike(_POLYGON_BODY_RE), let(split_rings, parse))


def wkt_geometry(text: Column | str, srid: Column | int | None = None) -> Column:
    """A geometry struct (Point or Polygon) from WKT text; null when unparseable. The polygon
    parse runs only for text that is not a point, once (bound with :func:`let`)."""
    t = _c(text)
    srid_col = F.lit(srid).cast("int") if not isinstance(srid, Column) else srid.cast("int")

    def polygon(rings: Column) -> Column:
        return F.when(rings.isNotNull(), F.struct(F.lit("Polygon").alias("type"), srid_col.alias("srid"),
                                                  F.array(rings).alias("parts")).cast(GEOMETRY_TYPE))

    pt = wkt_point(t)
    return F.when(pt.isNotNull(), F.struct(F.lit("Point").alias("type"), srid_col.alias("srid"),
                                           F.array(F.array(F.array(pt))).alias("parts")).cast(GEOMETRY_TYPE)) \
        .otherwise(let(wkt_polygon_rings(t), polygon)).cast(GEOMETRY_TYPE)


def all_vertices(geometry: Column | str) -> Column:
    """Every vertex of a geometry as one flat array."""
    return F.flatten(F.flatten(_c(geometry)["parts"]))


def all_finite(points: Column) -> Column:
    """True when every vertex has finite x and y."""
    def finite(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.forall(points, lambda p: finite(p["x"]) & finite(p["y"]))


# ---------------------------------------------------------------- edges and predicates

def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``struct<ax,ay,bx,by>``; the ring is closed implicitly."""
    return F.transform(
        ring,
        lambda a, i: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"),
            F.get(ring, (i + 1) % F.size(ring))["x"].alias("bx"),
            F.get(ring, (i + 1) % F.size(ring))["y"].alias("by"),
        ),
    )


def geometry_edges(geometry: Column | str) -> Column:
    """Parts, then rings, then edges of a geometry."""
    return F.transform(_c(geometry)["parts"], lambda part: F.transform(part, ring_edges))


def _on_edge(px: Column, py: Column, e: Column) -> Column:
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return (
        (cross == 0)
        & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
    )


def _crosses(px: Column, py: Column, e: Column) -> Column:
    straddles = (e["ay"] > py) != (e["by"] > py)
    x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
    return straddles & (px < x_at)


def _ring_on_boundary(px, py, edges):
    return F.exists(edges, lambda e: _on_edge(px, py, e))


def _ring_inside(px, py, edges):
    return (F.size(F.filter(edges, lambda e: _crosses(px, py, e))) % 2) == 1


def point_in_polygon(px: Column, py: Column, edges: Column) -> Column:
    """True when the point lies in the geometry, boundaries included: inside or on a part's
    shell and not strictly inside one of its holes. ``edges`` is :func:`geometry_edges`."""
    def part_ok(part: Column) -> Column:
        shell = F.get(part, 0)
        in_shell = _ring_on_boundary(px, py, shell) | _ring_inside(px, py, shell)
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(1)))
        in_hole = F.exists(holes, lambda h: ~_ring_on_boundary(px, py, h) & _ring_inside(px, py, h))
        return (F.size(part) > 0) & in_shell & ~in_hole
    return F.exists(edges, part_ok)


def point_strictly_inside(px: Column, py: Column, edges: Column) -> Column:
    """True when the point is inside a shell, outside its holes and on no ring at all."""
    def part_ok(part: Column) -> Column:
        shell = F.get(part, 0)
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(1)))
        return (
            (F.size(part) > 0)
            & _ring_inside(px, py, shell)
            & ~F.exists(part, lambda r: _ring_on_boundary(px, py, r))
            & ~F.exists(holes, lambda h: _ring_inside(px, py, h))
        )
    return F.exists(edges, part_ok)


def _orient(ax, ay, bx, by, cx, cy):
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_touch(e: Column, f: Column) -> Column:
    """True when two closed segments share at least one point."""
    o1 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["ax"], f["ay"])
    o2 = _orient(e["ax"], e["ay"], e["bx"], e["by"], f["bx"], f["by"])
    o3 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["ax"], e["ay"])
    o4 = _orient(f["ax"], f["ay"], f["bx"], f["by"], e["bx"], e["by"])
    proper = (o1 != o2) & (o3 != o4)
    return (
        proper
        | ((o1 == 0) & _on_edge(f["ax"], f["ay"], e))
        | ((o2 == 0) & _on_edge(f["bx"], f["by"], e))
        | ((o3 == 0) & _on_edge(e["ax"], e["ay"], f))
        | ((o4 == 0) & _on_edge(e["bx"], e["by"], f))
    )


def polygons_intersect(edges_a: Column, edges_b: Column) -> Column:
    """True when two polygons share any point: crossing or touching boundaries, or a vertex
    of one lying in the other (which covers containment)."""
    flat_a = F.flatten(F.flatten(edges_a))
    flat_b = F.flatten(F.flatten(edges_b))
    boundary = F.exists(flat_a, lambda e: F.exists(flat_b, lambda f: segments_touch(e, f)))
    a_in_b = F.exists(flat_a, lambda e: point_in_polygon(e["ax"], e["ay"], edges_b))
    b_in_a = F.exists(flat_b, lambda f: point_in_polygon(f["ax"], f["ay"], edges_a))
    return boundary | a_in_b | b_in_a


# ---------------------------------------------------------------- measures

def bbox(geometry: Column | str) -> Column:
    """``struct<x_min,y_min,x_max,y_max>`` over all vertices."""
    v = all_vertices(geometry)
    xs = F.transform(v, lambda p: p["x"])
    ys = F.transform(v, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("x_min"), F.array_min(ys).alias("y_min"),
        F.array_max(xs).alias("x_max"), F.array_max(ys).alias("y_max"),
    )


def with_area_centroid(df: DataFrame, geometry: str, out: str) -> DataFrame:
    """Add ``out`` = ``struct<x,y,area>``: planar area and area centroid of ``geometry``.

    Shells add area and holes subtract it whatever the ring orientation; parts combine by
    area; zero area gives null x, y. Sums are taken relative to the geometry's first vertex
    for precision. Computed in three projections (origin, per-ring sums, totals) so each
    sub-result is evaluated once."""
    g = F.col(geometry)
    staged = df.withColumn(f"_{out}_o", F.get(all_vertices(g), 0))
    ox, oy = F.col(f"_{out}_o")["x"], F.col(f"_{out}_o")["y"]

    def edge_fold(acc: Column, e: Column) -> Column:
        ax, ay, bx, by = e["ax"] - ox, e["ay"] - oy, e["bx"] - ox, e["by"] - oy
        c = ax * by - bx * ay
        return F.struct((acc["s"] + c).alias("s"), (acc["mx"] + (ax + bx) * c).alias("mx"),
                        (acc["my"] + (ay + by) * c).alias("my"))

    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    rings = F.flatten(F.transform(g["parts"], lambda part: F.transform(
        part, lambda r, k: F.struct(k.alias("k"), F.aggregate(ring_edges(r), zero, edge_fold).alias("t")))))
    staged = staged.withColumn(f"_{out}_r", rings)

    def ring_fold(acc: Column, r: Column) -> Column:
        w = F.when(r["k"] == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        sign = F.signum(r["t"]["s"])
        return F.struct(
            (acc["s"] + w * F.abs(r["t"]["s"]) / 2).alias("s"),
            (acc["mx"] + w * sign * r["t"]["mx"] / 6).alias("mx"),
            (acc["my"] + w * sign * r["t"]["my"] / 6).alias("my"),
        )

    staged = staged.withColumn(f"_{out}_t", F.aggregate(F.col(f"_{out}_r"), zero, ring_fold))
    t = F.col(f"_{out}_t")
    has_area = t["s"] != 0
    return staged.withColumn(out, F.when(g.isNotNull(), F.struct(
        F.when(has_area, ox + t["mx"] / t["s"]).alias("x"),
        F.when(has_area, oy + t["my"] / t["s"]).alias("y"),
        t["s"].alias("area"),
    ))).drop(f"_{out}_o", f"_{out}_r", f"_{out}_t")


def with_line_point(df: DataFrame, line: str, out: str, fraction: Column | float = 0.5) -> DataFrame:
    """Add ``out`` = ``struct<x,y,length>``: the point at ``fraction`` of a polyline's planar
    length, walking segment by segment from the first vertex."""
    ln = F.col(line)
    segs = F.transform(
        F.slice(ln, 1, F.greatest(F.size(ln) - 1, F.lit(0))),
        lambda a, i: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"),
            F.get(ln, i + 1)["x"].alias("bx"), F.get(ln, i + 1)["y"].alias("by"),
        ),
    )
    staged = df.withColumn(f"_{out}_s", F.transform(segs, lambda s: F.struct(
        s["ax"].alias("ax"), s["ay"].alias("ay"), s["bx"].alias("bx"), s["by"].alias("by"),
        F.sqrt((s["bx"] - s["ax"]) * (s["bx"] - s["ax"]) + (s["by"] - s["ay"]) * (s["by"] - s["ay"])).alias("len"))))
    sc = F.col(f"_{out}_s")
    staged = staged.withColumn(f"_{out}_L", F.aggregate(sc, F.lit(0.0), lambda acc, s: acc + s["len"]))
    target = F.col(f"_{out}_L") * _lit(fraction)

    def walk(acc: Column, s: Column) -> Column:
        hit = acc["x"].isNull() & (acc["done"] + s["len"] >= target) & (s["len"] > 0)
        part = (target - acc["done"]) / s["len"]
        return F.struct(
            (acc["done"] + s["len"]).alias("done"),
            F.when(hit, s["ax"] + (s["bx"] - s["ax"]) * part).otherwise(acc["x"]).alias("x"),
            F.when(hit, s["ay"] + (s["by"] - s["ay"]) * part).otherwise(acc["y"]).alias("y"),
        )

    start = F.struct(F.lit(0.0).alias("done"), F.lit(None).cast("double").alias("x"),
                     F.lit(None).cast("double").alias("y"))
    staged = staged.withColumn(f"_{out}_w", F.aggregate(sc, start, walk))
    w = F.col(f"_{out}_w")
    first = F.get(ln, 0)
    return staged.withColumn(out, F.when(ln.isNotNull() & (F.size(ln) > 0), F.struct(
        F.coalesce(w["x"], first["x"]).alias("x"),
        F.coalesce(w["y"], first["y"]).alias("y"),
        F.col(f"_{out}_L").alias("length"),
    ))).drop(f"_{out}_s", f"_{out}_L", f"_{out}_w")


# ---------------------------------------------------------------- projections

def mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    """Spherical web Mercator metres (EPSG:3857) to degrees."""
    lon = F.degrees(x / EARTH_RADIUS)
    lat = F.degrees(2 * F.atan(F.exp(y / EARTH_RADIUS)) - math.pi / 2)
    return lon, lat


def lonlat_to_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Degrees to spherical web Mercator metres."""
    mx = F.radians(lon) * EARTH_RADIUS
    my = F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) * EARTH_RADIUS
    return mx, my


def mercator_to_pixels(mx: Column, my: Column, zoom: int = 19) -> tuple[Column, Column]:
    """Web Mercator metres to world pixel coordinates at a zoom level."""
    world = 2 * math.pi * EARTH_RADIUS
    scale = TILE_SIZE * (2 ** zoom)
    px = (mx + math.pi * EARTH_RADIUS) / world * scale
    py = (math.pi * EARTH_RADIUS - my) / world * scale
    return px, py


def pixels_to_lonlat(px: Column, py: Column, zoom: int = 19) -> tuple[Column, Column]:
    """World pixel coordinates at a zoom level back to degrees."""
    world = 2 * math.pi * EARTH_RADIUS
    scale = TILE_SIZE * (2 ** zoom)
    mx = px / scale * world - math.pi * EARTH_RADIUS
    my = math.pi * EARTH_RADIUS - py / scale * world
    return mercator_to_lonlat(mx, my)


_DMS_RE = r"^\s*([0-9]+)\s+([0-9]+)\s+([0-9]+(?:\.[0-9]+)?)\s+([NSLOEW])\s*$"


def dms_to_degrees(text: Column | str) -> Column:
    """'d m s Q' text to signed degrees; S (south) and O or W (west) are negative.
    Malformed text gives null."""
    t = F.upper(_c(text))
    ok = t.rlike(_DMS_RE)
    d = F.regexp_extract(t, _DMS_RE, 1).cast("double")
    m = F.regexp_extract(t, _DMS_RE, 2).cast("double")
    s = F.regexp_extract(t, _DMS_RE, 3).cast("double")
    q = F.regexp_extract(t, _DMS_RE, 4)
    value = d + m / 60 + s / 3600
    return F.when(ok, F.when(q.isin("S", "O", "W"), -value).otherwise(value))


def degrees_to_dms(value: Column, positive: str, negative: str) -> Column:
    """Signed degrees as 'd m s Q' text with integer degrees and minutes and seconds to three
    decimals."""
    a = F.abs(value)
    total_ms = F.round(a * 3600000).cast("long")
    d = (total_ms / 3600000).cast("long")
    m = ((total_ms - d * 3600000) / 60000).cast("long")
    s = (total_ms - d * 3600000 - m * 60000) / 1000.0
    q = F.when(value < 0, F.lit(negative)).otherwise(F.lit(positive))
    return F.when(value.isNotNull(), F.format_string("%d %d %.3f %s", d, m, s, q))


# ---------------------------------------------------------------- rings to parts

def ring_signed_area(ring: Column) -> Column:
    """Planar signed area of a ring (shoelace): positive when counter-clockwise with y up."""
    edges = ring_edges(ring)
    return F.aggregate(edges, F.lit(0.0), lambda acc, e: acc + (e["ax"] * e["by"] - e["bx"] * e["ay"])) / 2


def rings_to_geometry(rings: Column, srid: Column | int | None = None, shells_clockwise: bool = True) -> Column:
    """Group a flat list of rings (as ESRI JSON and shapefiles store them) into polygon parts.

    Rings wound the shell way (clockwise by default, or every ring when none is) are shells, in
    their stored order; every other ring is a hole and goes under the smallest shell that
    contains its first vertex. A hole inside no shell becomes a part of its own, so no vertex
    is lost. One part gives a Polygon, several a MultiPolygon; vertices keep their order."""
    sign = -1.0 if shells_clockwise else 1.0

    def is_shell(t: Column) -> Column:
        return t["a"] * sign >= 0

    def grouped(tagged: Column) -> Column:
        has_shell = F.exists(tagged, is_shell)
        return F.struct(F.filter(tagged, lambda t: ~has_shell | is_shell(t)).alias("shells"),
                        F.filter(tagged, lambda t: has_shell & ~is_shell(t)).alias("holes"))

    def owner(shells: Column, h: Column) -> Column:
        p = F.get(h["r"], 0)
        none = F.struct(F.lit(-1).alias("i"), F.lit(float("inf")).alias("a"))

        def pick(acc: Column, s: Column) -> Column:
            edges = ring_edges(s["r"])
            inside = _ring_on_boundary(p["x"], p["y"], edges) | _ring_inside(p["x"], p["y"], edges)
            better = inside & (F.abs(s["a"]) < acc["a"])
            return F.when(better, F.struct(s["i"].alias("i"), F.abs(s["a"]).alias("a"))).otherwise(acc)
        return F.aggregate(shells, none, pick)["i"]

    def assemble(g: Column) -> Column:
        shells = g["shells"]
        owned = F.transform(g["holes"], lambda h: F.struct(owner(shells, h).alias("o"), h["r"].alias("r")))

        def parts(owned: Column) -> Column:
            return F.concat(
                F.transform(shells, lambda s: F.concat(
                    F.array(s["r"]), F.transform(F.filter(owned, lambda h: h["o"] == s["i"]), lambda h: h["r"]))),
                F.transform(F.filter(owned, lambda h: h["o"] < 0), lambda h: F.array(h["r"])),
            )
        return let(owned, parts)

    srid_col = srid.cast("int") if isinstance(srid, Column) else F.lit(srid).cast("int")

    def geometry(parts: Column) -> Column:
        return F.struct(
            F.when(F.size(parts) == 1, F.lit("Polygon")).otherwise(F.lit("MultiPolygon")).alias("type"),
            srid_col.alias("srid"),
            parts.alias("parts"),
        )

    def build(rs: Column) -> Column:
        tagged = F.transform(rs, lambda r, i: F.struct(i.alias("i"), r.alias("r"), ring_signed_area(r).alias("a")))
        return F.when(F.size(rs) > 0, let(let(let(tagged, grouped), assemble), geometry))
    return F.when(rings.isNotNull(), let(rings, build)).cast(GEOMETRY_TYPE)


def xy_rings(rings: Column) -> Column:
    """``[[[x, y], ...], ...]`` coordinate arrays to rings of ``struct<x, y>``."""
    return F.transform(rings, lambda r: F.transform(
        r, lambda p: F.struct(F.get(p, 0).cast("double").alias("x"), F.get(p, 1).cast("double").alias("y"))))


# ---------------------------------------------------------------- delta-encoded rings

_POLY_TAG = r"<poly>([^<]*)</poly>"


def decode_delta_rings(text: Column | str, zoom: int = 19) -> Column:
    """Geometry from ``<poly>style,width,x0,y0,dx1,dy1,...</poly>`` elements in world pixel units.

    The two style tokens are skipped; the first pair is absolute and every later pair a step
    from the running position (a prefix sum, folded with ``aggregate``). Pixels convert to
    degrees at ``zoom``. Rings of fewer than three points are dropped and each ring is closed.
    One ring gives a Polygon, several a MultiPolygon with one part per ring; none gives null."""
    polys = F.regexp_extract_all(_c(text), F.lit(_POLY_TAG), 1)

    def ring(poly: Column) -> Column:
        def from_coords(coords: Column) -> Column:
            n = (F.size(coords) / 2).cast("int")
            steps = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1),
                                              lambda i: F.struct(F.get(coords, i * 2).alias("dx"),
                                                                 F.get(coords, i * 2 + 1).alias("dy"))))
            start = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"),
                             F.array().cast("array<struct<x:long,y:long>>").alias("pts"))

            def step(acc: Column, s: Column) -> Column:
                x, y = acc["x"] + s["dx"], acc["y"] + s["dy"]
                return F.struct(x.alias("x"), y.alias("y"),
                                F.concat(acc["pts"], F.array(F.struct(x.alias("x"), y.alias("y")))).alias("pts"))
            return F.aggregate(F.coalesce(steps, F.array().cast("array<struct<dx:long,dy:long>>")), start, step)["pts"]

        def to_degrees(p: Column) -> Column:
            lon, lat = pixels_to_lonlat(p["x"].cast("double"), p["y"].cast("double"), zoom)
            return F.struct(lon.alias("x"), lat.alias("y"))

        def closed(pts: Column) -> Column:
            ring_pts = F.when(F.get(pts, 0) == F.element_at(pts, -1), pts).otherwise(F.concat(pts, F.slice(pts, 1, 1)))
            return F.when(F.size(pts) >= 3, ring_pts)
        coords = F.transform(F.slice(F.split(poly, ","), 3, 1 << 30), lambda t: F.trim(t).cast("long"))
        return let(F.transform(let(coords, from_coords), to_degrees), closed)

    rings = F.filter(F.transform(polys, ring), lambda r: r.isNotNull())
    return F.when(F.size(rings) > 0, F.struct(
        F.when(F.size(rings) == 1, F.lit("Polygon")).otherwise(F.lit("MultiPolygon")).alias("type"),
        F.lit(4326).alias("srid"),
        F.transform(rings, lambda r: F.array(r)).alias("parts"),
    )).cast(GEOMETRY_TYPE)


# ---------------------------------------------------------------- GML positions

_SRS_CODE = r"(?i)EPSG(?::|::|/0/|\.xml#)?([0-9]+)$"


def gml_position(pos: Column, srs_name: Column, axis_swap: Column | bool = False) -> Column:
    """``struct<x, y, srid>`` from a GML ``pos`` text ('x y', blank-separated, extra dimensions
    ignored) and its ``srsName`` ('EPSG:25833', 'urn:ogc:def:crs:EPSG::25833',
    'http://www.opengis.net/def/crs/EPSG/0/25833'); ``axis_swap`` reads latitude-first
    positions. Null when the text does not hold two numbers."""
    parts = F.split(F.trim(pos), r"\s+")
    a = F.get(parts, 0).try_cast("double")
    b = F.get(parts, 1).try_cast("double")
    swap = axis_swap if isinstance(axis_swap, Column) else F.lit(axis_swap)
    srid = F.regexp_extract(srs_name, _SRS_CODE, 1)
    return F.when(a.isNotNull() & b.isNotNull(), F.struct(
        F.when(swap, b).otherwise(a).alias("x"), F.when(swap, a).otherwise(b).alias("y"),
        F.when(srid != "", srid.cast("int")).alias("srid")))
