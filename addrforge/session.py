"""Session helpers: a tuned SparkSession and shared scratch locations.

Scratch data always lives under the folder the cluster names in ``spark.checkpoint.dir`` so
that every executor sees it and it survives the loss of any one machine. Only when that
setting is unset (a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "addrforge", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; registers a private one only when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="addrforge-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder, for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "addrforge", f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Reliably checkpoint a DataFrame into the shared checkpoint folder and return the
    checkpointed frame. Used for small, reused intermediate tables (such as conform specs) so
    that later stages neither recompute nor re-plan them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, min_partitions: int | None = None):
    """Round-robin a narrow input across the cluster before CPU-heavy per-row work.

    Only applied when the scan yields fewer partitions than the default parallelism (a single
    unsplittable file, say); wide inputs, the normal case at scale, pass through unchanged and
    pay no shuffle."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
