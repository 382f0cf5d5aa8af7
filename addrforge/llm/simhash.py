"""Near-duplicate documents by SimHash, found through the bit counts of fingerprint segments.

A fingerprint is cut into segments of two bits. The vector of their bit counts maps Hamming
distance to a smaller or equal Manhattan distance, so fingerprints within ``k`` bits lie within
``k`` steps on the grid of vectors. Cut into ``b`` bands, such a pair is within ``k // b`` steps
in at least one band; a range join on grid cells finds it there, and the bits decide."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrforge.llm.components import connected_components
from addrforge.llm.storage import saved
from addrforge.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Two bands: with up to three differing bits, one of them is at most one step off.
BANDS = 2
BAND_BITS = 64 // BANDS
#: Every second bit, from the lowest.
LOW_BITS = 0x5555555555555555


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text: each bit holds the majority of that bit over the
    hashes of all word shingles, repeats included (0 at a draw). ASCII letters are lower-cased
    and words end at ASCII white space. A text of fewer words is one shingle; one without words
    (null too) has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs``, ``bits`` being the fingerprint as a signed long."""

    def batches(parts):
        for part in parts:
            ids, texts = part.columns
            bits = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, bits long")


def _segment_counts(bits: Column) -> Column:
    """The bit count of every two-bit segment, in that segment's own two bits."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def near_pairs(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``(node, bits)``, whose ``bits`` differ from row to
    row, at ``max_bits`` or fewer differing bits. Complete for ``max_bits`` up to 3.

    Each node is home in its own cell of each band and visits the cells one step up; a pair one
    step apart meets there, once for a band. Only fingerprints in neighbouring cells meet, so
    the join has no group of all copies: equal fingerprints were merged before."""
    if not 0 <= max_bits < 2 * BANDS:
        raise ValueError(f"max_bits must be from 0 to {2 * BANDS - 1}")
    counts = _segment_counts(F.col("bits"))
    mask = F.lit((1 << BAND_BITS) - 1)
    bands = F.posexplode(F.array(*(F.shiftrightunsigned(counts, BAND_BITS * i).bitwiseAND(mask) for i in range(BANDS))))
    home = nodes.select("node", "bits", bands.alias("band", "cell"))
    # a segment's count can rise by one unless it is two
    steps = [F.when(F.col("cell").bitwiseAND(F.lit(2 << i)) == 0, F.col("cell") + F.lit(1 << i))
             for i in range(0, BAND_BITS, 2)]
    visits = home.select("node", "bits", "band", F.explode(F.array_compact(F.array("cell", *steps))).alias("at"),
                         F.col("cell").alias("own"))
    x, y = visits.alias("x"), home.alias("y")
    near = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits
    once = (F.col("x.own") != F.col("y.cell")) | (F.col("x.node") < F.col("y.node"))
    return x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.at") == F.col("y.cell")) & once & near).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every document and group those that links of ``max_bits`` or fewer differing
    bits connect: ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the group. Documents with equal fingerprints
    are one node of the link graph, however many there are. Texts without words (null, empty)
    share fingerprint zero. A row without ``doc_id`` is fingerprinted and gets its group, but
    never names one; repeated rows stay as often as they came. Other columns are not read."""
    marked = saved(fingerprints(docs, shingle_words), "simhash")
    nodes = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("node")).filter("node is not null"), "simhash-nodes")
    groups = connected_components(near_pairs(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``, once
    if its row is repeated. Rows without ``doc_id`` can't be told apart and all stay.

    Texts are shuffled once, by ``doc_id``, where repeated rows then lie side by side."""
    groups = simhash_groups(docs, shingle_words, max_bits)
    first = saved(groups.filter("doc_id = component_id").select("doc_id").distinct(), "simhash-kept")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    named = docs.join(first, docs["doc_id"] == first["doc_id"], "left_semi").withColumn("__copy", rank).filter("__copy = 1")
    return named.select(*docs.columns).unionAll(docs.filter("doc_id is null"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all ``documents``."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
