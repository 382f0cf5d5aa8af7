"""Near-duplicate embeddings of one label, found with a forest of random-projection trees.

Every tree cuts the space at random directions again and again. Vectors close to a cut go to both
sides, and each tree cuts elsewhere, so near vectors share a leaf in some tree. Within leaves all
vectors are compared; links are united over the whole forest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from addrforge.llm.components import connected_components
from addrforge.llm.storage import saved
from addrforge.tables import read_table

LEAST_COSINE = 0.98
TREES = 3
#: Vectors that the trees are fitted on, about; all vectors are then sorted into their leaves.
SAMPLE = 20_000
#: Vectors that a leaf should hold at most, and the most that one task compares with as many.
LEAF, BLOCK = 1_000, 2_048
#: Overlap on either side of a cut. The unit is how far near vectors typically lie apart along a
#: random direction; about one such pair in 200 is parted by a cut, and each tree cuts elsewhere.
SPILL = 0.75
#: Drawn vectors that a part of the space needs to get cuts of its own, and the largest share of
#: them that may lie in the overlap of a cut.
LEAST_DRAWN, MOST_OVERLAP = 32, 0.4
SEED = 11


@dataclass
class Tree:
    """Where to cut a part of the space along each direction, and what lies below and above its
    first cut. Without these, both sides go on with the same places."""

    cuts: np.ndarray
    below: "Tree | None" = None
    above: "Tree | None" = None


def grow(told: np.ndarray, spill: float, level: int = 0) -> Tree:
    """A tree fitted on drawn vectors, given by their places along one direction for each level.

    Each cut lies where the fewest vectors are near it, within the middle of them. If too many are,
    as in a clump of copies, that level has no cut (it lies at infinity)."""
    places = np.quantile(told, np.linspace(0.35, 0.65, 7), axis=0)
    near = np.stack([(np.abs(told - place) <= spill).mean(0) for place in places])
    best = near.argmin(0)
    every = np.arange(told.shape[1])
    tree = Tree(np.where(near[best, every] <= MOST_OVERLAP, places[best, every], np.inf))
    if level < told.shape[1]:
        low = told[:, level] <= tree.cuts[level]
        if min(low.sum(), (~low).sum()) >= LEAST_DRAWN:
            tree.below, tree.above = grow(told[low], spill, level + 1), grow(told[~low], spill, level + 1)
        elif low.all() and level + 1 < told.shape[1]:
            tree.below = grow(told, spill, level + 1)
    return tree


def leaves_of(tree: Tree, told: np.ndarray, spill: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf's number with the rows of ``told`` that lie in it, those near a cut in several."""
    stack = [(tree, 0, 1, np.arange(len(told)))]
    while stack:
        node, level, number, rows = stack.pop()
        if level == told.shape[1] or not len(rows):
            yield number, rows
            continue
        place, cut = told[rows, level], node.cuts[level]
        stack.append((node.below or node, level + 1, 2 * number, rows[place <= cut + spill]))
        stack.append((node.above or node, level + 1, 2 * number + 1, rows[place > cut - spill]))


class Forest:
    """Trees for the unit vectors of one length: for each label that was drawn often enough its own,
    and common ones for the others. ``share`` is the part of all vectors that was drawn."""

    def __init__(self, drawn: np.ndarray, labels: pd.Series, share: float, least: float, trees: int, leaf: int, seed: int):
        self.spill = SPILL * np.sqrt((2 - 2 * least) / drawn.shape[1])
        often = {label: rows for label, rows in labels.groupby(labels).indices.items() if len(rows) >= LEAST_DRAWN}
        levels = {label: levels_for(len(rows) / share, leaf) for label, rows in often.items()}
        rare = levels_for(LEAST_DRAWN / share, leaf)
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((trees, max([rare, *levels.values()]), drawn.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.common = self.fit(drawn, rare)
        self.own = {label: self.fit(drawn[rows], levels[label]) for label, rows in often.items()}

    def fit(self, drawn: np.ndarray, levels: int) -> tuple[int, list[Tree]]:
        return levels, [grow(drawn @ d[:levels].T, self.spill) for d in self.directions] if levels else []

    def leaves(self, unit: np.ndarray, label: object) -> list[list[int]]:
        """For each vector of a label the sorted numbers of its leaves in all trees."""
        levels, trees = self.own.get(label, self.common)
        if not trees:
            return [[0]] * len(unit)
        found: list[list[int]] = [[] for _ in range(len(unit))]
        for i, tree in enumerate(trees):
            for number, rows in leaves_of(tree, unit @ self.directions[i, :levels].T, self.spill):
                for row in rows:
                    found[row].append(i << 48 | number)
        return [sorted(x) for x in found]


def levels_for(vectors: float, leaf: int) -> int:
    """How often to cut so many vectors. Leaves grow with the root of their number up to ``leaf``,
    so that small labels are divided as well."""
    return max(0, round(1.2 * np.log2(vectors / min(leaf, 4 * np.sqrt(vectors)))))


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length one in double precision."""
    all_rows = np.stack(vectors.to_numpy()).astype(np.float64)
    all_rows /= np.abs(all_rows).max(1, keepdims=True)
    return all_rows / np.linalg.norm(all_rows, axis=1, keepdims=True)


def compare(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Compare the vectors of one leaf, or of two blocks of a large leaf.

    A pair that shares several leaves is counted in the first of them only, and within a leaf of
    several blocks in one pair of blocks. Returns for each vector the number of vectors (copies
    included) newly linked to it, and the smallest node that links within this group lead to."""
    unit, node, copies = units(group["vector"]), group["node"].to_numpy(), group["copies"].to_numpy()
    block, (first, second) = group["block"].to_numpy(), group[["first", "second"]].iloc[0]
    here = group["leaf"].iloc[0]
    links, least_node = np.zeros(len(group), dtype=np.int64), node.copy()
    earlier = [set(x[x < here].tolist()) for x in group["leaves"]]
    numbers = {leaf: i for i, leaf in enumerate(sorted(set().union(*earlier)))}
    shared = np.zeros((len(group), len(numbers)), dtype=np.float32)
    for i, own in enumerate(earlier):
        shared[i, [numbers[leaf] for leaf in own]] = 1
    linked = []
    for at in range(0, len(group), 512):
        near = unit[at:at + 512] @ unit.T >= least
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if first != second:  # pairs within a block are counted where that block meets itself
            near &= block[at:at + 512, None] != block[None, :]
        linked.append(near)
        new = near if not numbers else near & ~(shared[at:at + 512] @ shared.T > 0)
        links[at:at + 512] = new @ copies
    changed = True
    while changed:
        before = least_node.copy()
        for i, near in enumerate(linked):
            own = slice(512 * i, 512 * i + len(near))
            around = np.where(near, least_node[None, :], np.iinfo(np.int64).max).min(1)
            least_node[own] = np.minimum(least_node[own], around)
        changed = bool((least_node != before).any())
    some = (links > 0) | (least_node != node)
    return pd.DataFrame({"node": node[some], "links": links[some], "least": least_node[some]})


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, trees: int = TREES, leaf: int = LEAF,
                           sample: int = SAMPLE, seed: int = SEED) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that have equal labels
    and a cosine of at least ``least``.

    Per row: ``n_links`` (rows linked to it directly), ``component_id`` (the smallest ``vec_id``
    that links lead to) and ``kept`` (whether that is its own). Rows link with nothing if the label
    is null, or the vector is null, empty, all zero or holds null or non-finite components; so do
    vectors of different lengths. Equal vectors are compared once, however many there are. A leaf
    that cuts cannot divide is compared in pairs of blocks, so a task never holds more than two
    blocks. Rows without ``vec_id`` link with nothing; repeated ids are linked like other rows."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.when(good, F.col("embedding")).alias("embedding"))
    nodes = saved(rows.filter("embedding is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumnRenamed("embedding", "vector"), "vectors")

    sizes = nodes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()
    forests: dict[int, Forest] = {}
    for size, n in sizes:  # a row for each length of vector
        share = min(1.0, sample / n)
        chance = F.pmod(F.xxhash64("node", "label", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
        drawn = nodes.filter((F.size("vector") == size) & (chance < share)).select("vector", "label").toPandas()
        if len(drawn):
            forests[size] = Forest(units(drawn["vector"]), drawn["label"], share, least, trees, leaf, seed)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for (size, label), some in part.groupby([part["vector"].map(len), "label"]):
                forest = forests.get(size)
                yield some.assign(leaves=forest.leaves(units(some["vector"]), label) if forest else [[0]] * len(some))

    with_leaves = StructType([*nodes.schema.fields, StructField("leaves", ArrayType(LongType()))])
    placed = saved(nodes.mapInPandas(place, with_leaves), "vector-leaves")
    split = F.ceil(F.count("*") / BLOCK).cast("int")
    key = ["label", "size", "leaf"]
    spread = placed.select("label", F.size("vector").alias("size"), "node", "copies", "vector", "leaves", F.explode("leaves").alias("leaf"))
    blocks = saved(spread.groupBy(key).agg(split.alias("blocks")).filter("blocks > 1"), "vector-blocks")
    own = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    pairs = (spread.join(blocks, key, "left").withColumn("block", own).withColumn("other", other)
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other", "blocks"))
    found = saved(pairs.groupBy(*key, "first", "second").applyInPandas(
        lambda group: compare(group, least), "node long, links long, least long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(counted, "node", "left").join(groups, "node", "left").select(
        "label", F.col("vector").alias("embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
