"""Order-dependent operators expressed as windows and aggregates: keep-first de-duplication,
cross-source conflation, interval merging and gaps, ordered export and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ties must be broken by the caller's order).

    Written as an aggregate of ``min_by`` over a struct rather than a window, so each key is
    pre-reduced map side before the shuffle: a hot key costs one row per partition, not one
    row per record."""
    cols = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, sort_key).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
    )


def merge_intervals(df: DataFrame, lo: str, hi: str, buckets: int = 0) -> DataFrame:
    """Merge intervals that overlap or touch, transitively, into ``(run, lo, hi)`` rows, where
    ``run`` numbers the merged intervals 0, 1, 2, ... in order.

    This is a sequential sweep made parallel: intervals sharing a start are first reduced to
    the longest (partial aggregation, so a hot start value costs nothing), then split into
    ``buckets`` ranges of ``lo`` by approximate quantiles. Each bucket is swept on its own,
    seeded with the largest end of all earlier buckets (a prefix maximum over a one-row-per-
    bucket summary), and run numbers are offset by the run starts of earlier buckets (a prefix
    sum over the same kind of summary). No step holds more than one bucket's intervals."""
    spark = df.sparkSession
    n = buckets if buckets > 1 else int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    base = (df.select(lo, hi).filter(F.col(lo).isNotNull() & F.col(hi).isNotNull())
            .groupBy(lo).agg(F.max(hi).alias(hi)))
    cuts = sorted(set(base.approxQuantile(lo, [i / n for i in range(1, n)], 0.001))) if n > 1 else []
    bucket = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda c: c <= F.col(lo))) if cuts \
        else F.lit(0)
    tagged = base.withColumn("_b", bucket.cast("int"))

    # largest end of all earlier buckets, from a one-row-per-bucket summary
    ends = tagged.groupBy("_b").agg(F.max(hi).alias("_bmax"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select("_b", F.max("_bmax").over(before).alias("_carry"))
    tagged = tagged.join(F.broadcast(carry), "_b")

    inside = Window.partitionBy("_b").orderBy(lo, hi).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.greatest(F.max(hi).over(inside), F.col("_carry"))
    marked = tagged.withColumn("_start", F.when(prev.isNull() | (F.col(lo) > prev), 1).otherwise(0))
    upto = Window.partitionBy("_b").orderBy(lo, hi).rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_local", F.sum("_start").over(upto))

    # run numbers continue from the run starts of earlier buckets
    starts = marked.groupBy("_b").agg(F.sum("_start").alias("_n"))
    offsets = starts.select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    runs = marked.join(F.broadcast(offsets), "_b").withColumn("run", F.col("_offset") + F.col("_local") - 1)
    return runs.groupBy("run").agg(F.min(lo).alias(lo), F.max(hi).alias(hi))


def interval_gaps(merged: DataFrame, lo: str, hi: str, run: str = "run") -> DataFrame:
    """Gaps between consecutive merged intervals, ``(gap_lo, gap_hi)``: each run's end paired
    with the start of the run numbered one higher (an equi-join, not a global ordering)."""
    nxt = merged.select((F.col(run) - 1).alias(run), F.col(lo).alias("gap_hi"))
    return merged.join(nxt, run).select(F.col(hi).alias("gap_lo"), "gap_hi")
