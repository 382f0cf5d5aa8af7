"""Mixing sources to target weights, with DataFrame operations only.

Weights stand on the nodes of a tree (domain, language, source). A token budget runs down the
tree: siblings share their parent's part by weight, and what one cannot fill goes to its siblings
first; only what a whole subtree cannot fill reaches the subtree's own siblings. Each leaf then
gives the first documents of its seeded epochs, as many as its part of the budget holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrforge.llm.storage import saved
from addrforge.tables import read_table

SEED = 17
MAX_EPOCHS = 4
#: A leaf's documents are counted in so many ranges of their order before single ones are looked at.
RANGE_BITS = 12

#: Target weights: domains by length of text, and languages within every domain; others weigh 1.
DOMAIN_WEIGHTS = {("note",): 2.0, ("article",): 5.0, ("book",): 3.0}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}
WEIGHTS = DOMAIN_WEIGHTS | {(*d, lang): w for d in DOMAIN_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def length_domain(text: Column) -> Column:
    """A content domain told by the length of a text: note, article or book."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1_000, "note").when(n < 20_000, "article").otherwise("book")


def share_budget(leaves: DataFrame, depth: int) -> DataFrame:
    """Divide the budget in column ``part`` over a tree. ``leaves`` has a row per leaf: ``node_1``
    to ``node_<depth>`` (the names of the nodes above it and its own, unique in the tree),
    ``weight_1`` and on (their weights) and ``room`` (the most tokens it can give). ``part``
    becomes the leaf's own share.

    Siblings are filled in proportion to their weights until each is full or the parent's part is
    spent. The common fill per weight follows from sorting them by room per weight: it is what is
    left, spread over a node and those after it, at the first node that can hold it."""
    for i in range(1, depth + 1):
        node, parent = f"node_{i}", [f"node_{i - 1}"] if i > 1 else [F.lit(0)]
        weight = F.greatest(F.first(f"weight_{i}").cast("double"), F.lit(0.0))
        siblings = leaves.groupBy(*(f"node_{j}" for j in range(max(i - 1, 1), i + 1))).agg(
            F.first("part").alias("amount"), F.sum("room").cast("double").alias("holds"), weight.alias("weight"))
        siblings = siblings.filter("weight > 0").withColumn("ratio", F.col("holds") / F.col("weight"))
        family = Window.partitionBy(parent)
        order = family.orderBy("ratio", node)
        filled = F.coalesce(F.sum("holds").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        level = (F.col("amount") - filled) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        levels = siblings.withColumn("level", level).withColumn("at", F.row_number().over(order))
        fill = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("at", "level"))).over(family)["level"]
        given = levels.select(node, F.least("holds", F.coalesce(fill * F.col("weight"), "holds")).alias("given"))
        leaves = leaves.join(given, node, "left").withColumn("part", F.coalesce("given", F.lit(0.0))).drop("given")
    return leaves


def _order_in(epoch: Column, seed: int) -> Column:
    """Where a document stands in an epoch: a hash of seed, epoch and id."""
    return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id"))


def mix_to_weights(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], budget: float = 1.0,
                   max_epochs: int = MAX_EPOCHS, seed: int = SEED, tokens: Column | None = None) -> DataFrame:
    """The documents of ``docs``, taken so that the tree of ``levels`` (name to column, from the
    root down) meets ``weights`` (path to weight among siblings; 1 if not named, 0 leaves a
    subtree out). ``budget`` is the number of tokens to take as a share of all there are.

    Returns the columns of ``docs`` and ``epoch`` (in place of any such column), from 0: a leaf whose part exceeds its tokens
    repeats its documents, each epoch in a new order, up to ``max_epochs`` times. An epoch that is
    not needed whole gives its first documents, as long as their tokens fit; documents without
    tokens cost nothing. ``tokens`` counts a document's tokens (words by default). Null keys are
    a branch of their own. Rows that repeat a ``doc_id`` stand side by side in every epoch and go
    in or stay out together.

    Text is read twice and never shuffled: only ids, keys and counts are."""
    names = list(levels)
    path = lambda i: F.to_json(F.struct(*(levels[n].alias(n) for n in names[:i])), {"ignoreNullFields": "false"})
    leaf = path(len(names))
    count = word_count(F.col("text")) if tokens is None else tokens
    nodes = {f"node_{i}": path(i) for i in range(1, len(names) + 1)}
    keys = {f"key_{i}": column for i, column in enumerate(levels.values(), 1)}
    sized = saved(docs.select("doc_id", *(c.alias(n) for n, c in (nodes | keys).items()), leaf.alias("leaf"),
                              count.alias("tokens")), "mixing-sizes")
    leaves = sized.groupBy("leaf", *nodes, *keys).agg(F.sum("tokens").alias("total"))
    for i in range(1, len(names) + 1):
        weight = F.lit(1.0)
        for at, w in weights.items():
            if len(at) == i:
                here = F.array(*(F.col(f"key_{j}").eqNullSafe(F.lit(value)) for j, value in enumerate(at, 1)))
                weight = F.when(F.forall(here, lambda same: same), F.lit(float(w))).otherwise(weight)
        leaves = leaves.withColumn(f"weight_{i}", weight)
    everything = leaves.agg((F.sum("total") * budget).alias("part"))
    shared = share_budget(leaves.withColumn("room", F.col("total") * max_epochs).join(F.broadcast(everything)), len(names))
    # a leaf without any tokens fills no budget; its documents go in once
    full = F.when(F.col("total") > 0, F.floor(F.col("part") / F.col("total") + 1e-9)).otherwise(1).cast("int")
    left_out = F.exists(F.array(*(F.col(f"weight_{i}") <= 0 for i in range(1, len(names) + 1))), lambda out: out)
    plan = saved(shared.filter(~left_out).select("leaf", full.alias("full"), F.greatest(
        F.col("part") - full * F.col("total"), F.lit(0.0)).alias("rest")), "mixing-parts")

    # where the epoch that is not needed whole ends: first the range of hashes, then the document
    at = _order_in(F.col("full"), seed)
    place = F.shiftrightunsigned(at, 64 - RANGE_BITS)
    placed = sized.join(plan.filter("rest > 0"), "leaf").select(
        "leaf", "doc_id", "tokens", "rest", at.alias("at"), place.alias("place"))
    by_leaf = Window.partitionBy("leaf")
    sums = placed.groupBy("leaf", "place", "rest").agg(F.sum("tokens").alias("here"))
    before = F.sum("here").over(by_leaf.orderBy("place")) - F.col("here")
    edge = (sums.withColumn("before", before).filter("before + here > rest").groupBy("leaf")
            .agg(F.min_by(F.struct("place", "before"), "place").alias("edge")).select("leaf", "edge.place", "edge.before"))
    running = F.col("before") + F.sum("tokens").over(by_leaf.orderBy("at", "doc_id"))
    stop = (placed.join(edge, ["leaf", "place"]).withColumn("running", running).filter("running > rest")
            .groupBy("leaf").agg(F.min(F.struct("at", "doc_id")).alias("stop")))
    end = F.struct("full", "rest", "stop").alias("__end")
    ends = saved(plan.join(stop, "leaf", "left").select(F.col("leaf").alias("__leaf"), end), "mixing-plan")

    # hashes are compared by range first, which orders them as unsigned numbers
    at = _order_in(F.col("__end.full"), seed)
    own = F.struct(F.shiftrightunsigned(at, 64 - RANGE_BITS).alias("place"), at.alias("at"), F.col("doc_id"))
    stop = F.col("__end.stop")
    last = F.struct(F.shiftrightunsigned(stop["at"], 64 - RANGE_BITS).alias("place"), stop["at"].alias("at"), stop["doc_id"])
    copies = F.col("__end.full") + F.when((F.col("__end.rest") > 0) & (stop.isNull() | (own < last)), 1).otherwise(0)
    return (docs.withColumn("__leaf", leaf).join(ends, "__leaf").withColumn("__copies", copies).filter("__copies > 0")
            .select(*(c for c in docs.columns if c != "epoch"),
                    F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("epoch")))


def document_levels() -> dict[str, Column]:
    """The tree over documents: domain (told by length), language, source."""
    return {"domain": length_domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents, in which epochs, make a corpus of the same size with the target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_to_weights(docs, document_levels(), WEIGHTS)
    return mixed.select("doc_id", length_domain(F.col("text")).alias("domain"), "lang", "source", "epoch",
                        word_count(F.col("text")).alias("n_tokens"))
