"""The nearest of many points, however far away, without comparing all pairs.

Points are placed on the unit sphere, where straight distances grow with those along the surface and
neither the poles nor the date line are special. Cubic cells of halving size hold them. From coarse to
fine, each cell of the searching side keeps those cells of the other side that may hold its nearest
point: those no farther at best than the nearest one is at worst. What is left at the finest size is
compared point by point."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrforge.session import cut_lineage

EARTH_RADIUS = 6378137.0
#: Halvings of the cube around the sphere at each size of cell, from some 300 cells on the surface to
#: cells about 200 metres wide. Most pairs arise at the end, so the last steps are the smallest.
SIZES = (3, 6, 9, 12, 14, 15, 16)
AXES = ("x", "y", "z")
#: Squared distances this close count as equal, so that rounding loses no cell.
SLACK = 1e-15


def great_circle(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Metres along the surface between two places in degrees."""
    up, out = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    share = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * out * out
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def _on_sphere(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """``df`` with the point on the unit sphere and its finest cell."""
    phi, lam = F.radians(lat), F.radians(lon)
    placed = df.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)})
    last = 2 ** SIZES[-1] - 1
    return placed.withColumn("cell", F.struct(*(
        F.least(F.floor((F.col(a) + 1) * 2.0 ** (SIZES[-1] - 1)), F.lit(last).cast("long")).alias(a) for a in AXES)))


def _coarser(cell: Column, steps: int) -> Column:
    return F.struct(*(F.shiftright(cell[a], steps).alias(a) for a in AXES))


def _cells(points: DataFrame) -> DataFrame:
    """Every finest cell with the box around its points."""
    return points.groupBy("cell").agg(*(f(a).alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "low"), (F.max, "high"))))


def _at_size(cells: DataFrame, halvings: int) -> DataFrame:
    return cells.groupBy(_coarser(F.col("cell"), SIZES[-1] - halvings).alias("cell")).agg(
        *(f(f"{name}_{a}").alias(f"{name}_{a}") for a in AXES for f, name in ((F.min, "low"), (F.max, "high"))))


def nearest_points(queries: DataFrame, points: DataFrame, query: str, point: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """For each row of ``queries`` the nearest row of ``points``: ``(query, point, metres)``. Of points
    equally near, the smallest ``point`` counts. Both sides have a key and ``lon`` and ``lat`` in degrees;
    rows where either is null or not finite are left out.

    Points at one place are one, however many there are. Cells are joined on their parents, and only the
    last join holds points."""
    known = lambda df: df.filter(F.abs(lon).isNotNull() & (F.abs(lon) < math.inf) & (F.abs(lat) < math.inf))
    placed = cut_lineage(queries.select(query, lon, lat))  # a filter would otherwise compute the places anew
    own = cut_lineage(_on_sphere(known(placed), lon, lat))
    others = cut_lineage(_on_sphere(known(points).groupBy(F.col(lon).alias("other_lon"), F.col(lat).alias("other_lat")).agg(
        F.min(point).alias(point)), "other_lon", "other_lat"))
    own_cells, other_cells = cut_lineage(_cells(own)), cut_lineage(_cells(others))
    whole = _coarser(F.col("cell"), SIZES[-1])
    pairs = own_cells.select(whole.alias("own_cell"), whole.alias("other_cell")).distinct()
    for before, halvings in zip((0, *SIZES), SIZES):
        ours, theirs = _at_size(own_cells, halvings).alias("a"), _at_size(other_cells, halvings).alias("b")
        up = lambda side: _coarser(F.col(f"{side}.cell"), halvings - before)
        near = pairs.join(ours, F.col("own_cell") == up("a")).join(theirs, F.col("other_cell") == up("b"))
        least, most = F.lit(0.0), F.lit(0.0)
        for a in AXES:
            apart = F.greatest(F.col(f"a.low_{a}") - F.col(f"b.high_{a}"), F.col(f"b.low_{a}") - F.col(f"a.high_{a}"), F.lit(0.0))
            across = F.greatest(F.col(f"a.high_{a}") - F.col(f"b.low_{a}"), F.col(f"b.high_{a}") - F.col(f"a.low_{a}"))
            least, most = least + apart * apart, most + across * across
        near = cut_lineage(near.select(F.col("a.cell").alias("own_cell"), F.col("b.cell").alias("other_cell"), least.alias("least"), most.alias("most")))
        bound = near.groupBy("own_cell").agg((F.min("most") + SLACK).alias("bound"))
        pairs = near.join(bound, "own_cell").filter("least <= bound").select("own_cell", "other_cell")
    met = own.join(pairs, F.col("cell") == F.col("own_cell")).select(query, lon, lat, "other_cell").join(
        others.select(point, "other_lon", "other_lat", F.col("cell").alias("at")), F.col("other_cell") == F.col("at"))
    metres = great_circle(F.col(lon), F.col(lat), F.col("other_lon"), F.col("other_lat"))
    return met.groupBy(query).agg(F.min(F.struct(metres.alias("metres"), F.col(point))).alias("n")).select(query, f"n.{point}", "n.metres")
