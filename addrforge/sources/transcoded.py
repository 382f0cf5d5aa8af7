"""Text files whose character set is unknown.

Each file gets the first charset that decodes all of its bytes: the one detected from its
whole content (when a detector is installed), then a fixed list of candidates. Detection is a small
per-file task; the files are then read by Spark's own CSV reader, one scan per charset found,
and the scans are unioned by column name."""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

try:
    from charset_normalizer import from_bytes as _detect
except ImportError:
    _detect = None

# charsets tried, in order, after the detected one
CANDIDATES = ("utf-8", "big5", "big5hkscs", "cp950", "latin1")
# Java names of the Python codecs above, for Spark's reader
JAVA_CHARSETS = {
    "utf-8": "UTF-8", "big5": "Big5", "big5hkscs": "Big5-HKSCS", "cp950": "x-windows-950",
    "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1", "cp1252": "windows-1252", "ascii": "US-ASCII",
    "utf-16": "UTF-16", "gb2312": "GB2312", "gbk": "GBK", "gb18030": "GB18030", "shift_jis": "Shift_JIS",
    "euc_jp": "EUC-JP", "euc_kr": "EUC-KR", "cp1251": "windows-1251", "cp1250": "windows-1250",
}


def _canonical(name: str | None) -> str | None:
    if not name:
        return None
    try:
        return codecs.lookup(name).name
    except LookupError:
        return None


def pick_charset(content: bytes, candidates: Sequence[str] = CANDIDATES, detect: bool = True) -> str | None:
    """The first of (detected, *candidates) that decodes every byte of ``content``."""
    order = []
    if detect and _detect is not None:
        best = _detect(content).best()
        order.append(_canonical(best.encoding) if best is not None else None)
    order += [_canonical(c) for c in candidates]
    for name in order:
        if name is None:
            continue
        try:
            content.decode(name)
            return name
        except (UnicodeDecodeError, LookupError):
            continue
    return None


def detect_charsets(spark: SparkSession, paths: str | Sequence[str], candidates: Sequence[str] = CANDIDATES,
                    detect: bool = True) -> DataFrame:
    """(path, charset) per file: the Python codec name that decodes the whole file."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"path": batch["path"],
                                "charset": [pick_charset(bytes(c), candidates, detect) for c in batch["content"]]})
    roots = [paths] if isinstance(paths, str) else list(paths)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(roots)
    return files.select("path", "content").mapInPandas(run, "path string, charset string")


def read_transcoded_csv(spark: SparkSession, paths: str | Sequence[str], candidates: Sequence[str] = CANDIDATES,
                        detect: bool = True, **csv_options: str) -> DataFrame:
    """CSV files of mixed charsets as text columns plus ``charset``. The per-file charset list
    (one row per file) comes to the driver to plan one scan per charset."""
    found = detect_charsets(spark, paths, candidates, detect).collect()
    undecodable = [r["path"] for r in found if r["charset"] is None]
    if undecodable:
        raise ValueError(f"no candidate charset decodes {undecodable[:5]}")
    by_charset: dict[str, list[str]] = {}
    for r in found:
        by_charset.setdefault(r["charset"], []).append(r["path"])
    options = {"header": "true", "inferSchema": "false", "escape": '"', **csv_options}
    scans = []
    for charset, files in sorted(by_charset.items()):
        java = JAVA_CHARSETS.get(charset, charset)
        scans.append(spark.read.options(**options).option("encoding", java).csv(files)
                     .withColumn("charset", F.lit(charset)))
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out
