"""Spatial joins as grid equi-joins.

Spark has no spatial predicates, and a theta join on "point in polygon" plans as a nested
loop. Instead every polygon is assigned to the grid cells its bounding box covers and every
point to its cell, so candidate pairs meet through an ordinary (shuffled or broadcast)
equi-join on the cell key; only candidates are tested exactly.

The cell size comes from the data (median polygon box extent). Polygons much larger than a
cell use a coarser level of the grid (cell size times a power of four), so one outsized
polygon never explodes into millions of cell rows; points carry one key per level in use.
Boundaries count as inside, so a point on an edge shared by two polygons matches both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrforge.functions.geometry import bbox, geometry_edges, point_in_polygon, polygons_intersect

MAX_CELLS_PER_POLYGON = 16
LEVEL_FACTOR = 4
MAX_LEVELS = 12


def grid_cell_size(polygons: DataFrame, geometry: str = "geometry") -> float:
    """Median bounding-box extent of the polygons: one scalar from an approximate percentile."""
    b = bbox(F.col(geometry))
    extent = F.greatest(b["x_max"] - b["x_min"], b["y_max"] - b["y_min"])
    value = polygons.select(F.percentile_approx(extent, 0.5).alias("m")).first()["m"]
    return float(value) if value and value > 0 else 1.0


def _cells_at(box: Column, size: float):
    x0, x1 = F.floor(box["x_min"] / size), F.floor(box["x_max"] / size)
    y0, y1 = F.floor(box["y_min"] / size), F.floor(box["y_max"] / size)
    return x0, x1, y0, y1, (x1 - x0 + 1) * (y1 - y0 + 1)


def prepare_polygons(polygons: DataFrame, geometry: str, cell: float) -> DataFrame:
    """Polygons with ``_box``, ``_edges`` and their grid level ``_level``."""
    staged = polygons.withColumn("_box", bbox(F.col(geometry))).withColumn("_edges", geometry_edges(F.col(geometry)))
    level = None
    for k in range(MAX_LEVELS):
        *_, n = _cells_at(F.col("_box"), cell * LEVEL_FACTOR ** k)
        level = F.when(n <= MAX_CELLS_PER_POLYGON, F.lit(k)) if level is None else level.when(
            n <= MAX_CELLS_PER_POLYGON, F.lit(k))
    return staged.withColumn("_level", level.otherwise(F.lit(MAX_LEVELS - 1)))


def _cell_rows(df: DataFrame, cell: float) -> DataFrame:
    """Explode each row into the cells that its box covers at the grid level ``_cl``."""
    size = F.lit(cell) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_cl"))
    x0, x1, y0, y1, _ = _cells_at(F.col("_box"), size)
    return (df.withColumn("_cx", F.explode(F.sequence(x0, x1)))
              .withColumn("_cy", F.explode(F.sequence(y0, y1))))


def used_levels(prepared: DataFrame) -> list[int]:
    """The (few) grid levels the polygons use."""
    return sorted(r[0] for r in prepared.select("_level").distinct().collect())


def points_in_polygons(points: DataFrame, x: str, y: str, polygons: DataFrame, geometry: str,
                       cell: float | None = None) -> DataFrame:
    """Inner spatial join: one row per (point, polygon) where the point lies in the polygon,
    boundaries included. Points with null coordinates never match. Returns the columns of
    both inputs (without the geometry)."""
    cell = cell or grid_cell_size(polygons, geometry)
    prepared = prepare_polygons(polygons, geometry, cell)
    levels = used_levels(prepared)
    poly_cells = _cell_rows(prepared.withColumn("_cl", F.col("_level")), cell).drop(geometry)
    pts = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    pts = pts.withColumn("_cl", F.explode(F.array(*[F.lit(k) for k in levels])))
    size = F.lit(cell) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_cl"))
    pts = pts.withColumn("_cx", F.floor(F.col(x) / size)).withColumn("_cy", F.floor(F.col(y) / size))
    cand = pts.join(poly_cells, ["_cl", "_cx", "_cy"], "inner")
    b = F.col("_box")
    in_box = F.col(x).between(b["x_min"], b["x_max"]) & F.col(y).between(b["y_min"], b["y_max"])
    hit = cand.filter(in_box).filter(point_in_polygon(F.col(x), F.col(y), F.col("_edges")))
    return hit.drop("_cl", "_cx", "_cy", "_box", "_edges", "_level")


def polygons_intersecting(left: DataFrame, left_geometry: str, right: DataFrame, right_geometry: str,
                          cell: float | None = None) -> DataFrame:
    """Inner spatial join of polygons that share any point (overlap, touching edges or
    corners, containment).

    Polygons of both sides stand in a few cells at the grid level of their own size, and in the
    parent cells at every coarser level that the other side uses. A pair meets at the coarser of
    its two levels, so a country among parcels costs a few rows for each parcel, on either side.
    Candidates that meet in several cells are kept only in the cell holding the lower-left corner
    of their boxes' intersection, so each pair appears once."""
    cell = cell or grid_cell_size(right, right_geometry)
    lft, rgt = prepare_polygons(left, left_geometry, cell), prepare_polygons(right, right_geometry, cell)
    # parent cells never meet parent cells: those of the left meet only polygons at home there ("_up")
    own, up = F.array(F.struct(F.col("_level").alias("_cl"), F.lit(False).alias("_up"))), lambda levels: F.transform(
        F.filter(F.array(*[F.lit(k) for k in levels]).cast("array<int>"), lambda k: k > F.col("_level")),
        lambda k: F.struct(k.alias("_cl"), F.lit(True).alias("_up")))
    at_home = F.array(*[F.struct(F.col("_level").alias("_cl"), F.lit(x).alias("_up")) for x in (False, True)])
    below = F.transform(up(used_levels(lft)), lambda p: F.struct(p["_cl"].alias("_cl"), F.lit(False).alias("_up")))

    def cells(polygons: DataFrame, geometry: str, places: Column, side: str) -> DataFrame:
        rows = polygons.withColumn("_at", F.explode(places)).withColumns({"_cl": F.col("_at._cl"), "_up": F.col("_at._up")})
        return _cell_rows(rows, cell).drop(geometry, "_at", "_level").withColumnsRenamed({"_box": f"_{side}box", "_edges": f"_{side}edges"})

    cand = cells(lft, left_geometry, F.concat(own, up(used_levels(rgt))), "l").join(
        cells(rgt, right_geometry, F.concat(at_home, below), "r"), ["_up", "_cl", "_cx", "_cy"])
    lb, rb = F.col("_lbox"), F.col("_rbox")
    boxes_meet = (lb["x_min"] <= rb["x_max"]) & (rb["x_min"] <= lb["x_max"]) & \
                 (lb["y_min"] <= rb["y_max"]) & (rb["y_min"] <= lb["y_max"])
    size = F.lit(cell) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_cl"))
    ix = F.greatest(lb["x_min"], rb["x_min"])
    iy = F.greatest(lb["y_min"], rb["y_min"])
    owner = (F.floor(ix / size) == F.col("_cx")) & (F.floor(iy / size) == F.col("_cy"))
    hits = cand.filter(boxes_meet & owner).filter(polygons_intersect(F.col("_ledges"), F.col("_redges")))
    return hits.drop("_up", "_cl", "_cx", "_cy", "_lbox", "_rbox", "_ledges", "_redges")
