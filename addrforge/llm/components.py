"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrforge.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("e")).select("e.a", "e.b")


def _star(neighbours: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``larger`` only neighbours above the node move; otherwise all rows already lead to
    smaller neighbours, and the node itself moves too. Minima are aggregated before the shuffle
    and joined back, so a node with very many neighbours never sits in one group."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = neighbours.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (long columns ``a`` and ``b``), where
    ``component`` is the smallest node that links lead to.

    Alternates between linking larger neighbours and smaller neighbours to the smallest node
    around, until nothing changes; the number of rounds grows with the logarithm of the number
    of nodes. Every round is checkpointed to the shared folder, so a lost executor costs one
    round at most. Links with a null end and self-links say nothing and are ignored; an empty
    table gives an empty result."""
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a <> b").filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        edges = cut_lineage(_star(_star(_both_ways(edges), larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
