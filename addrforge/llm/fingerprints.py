"""Document fingerprints: quartile digests of hashed byte triplets, which can be compared.

A digest counts every triplet of neighbouring bytes in one of 256 buckets and keeps, for each
bucket, the quartile of its count, and with it the logarithm of the text's length. Texts that
share most of their bytes have most quartiles in common."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
#: The difference at which two digests count as unrelated.
FAR = 300
#: Cost of quartiles that are 0, 1, 2 or 3 apart.
APART = np.array([0, 1, 2, 6])
#: Steps of length: the number of bytes grows by a quarter from one to the next.
LENGTH_STEP = np.log(1.25)
BLOCK = 1 << 20


def digest(text: str | None) -> str:
    """The fingerprint of a whole text: two hexadecimal digits for its length, then one for
    each two buckets. Null is an empty text; a text without triplets has length and zeros only."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, max(len(data) - 2, 0), BLOCK):
        part = data[at:at + BLOCK + 2].astype(np.uint32)
        triplet = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount((triplet * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > quartiles).sum(1).astype(np.uint8)
    length = min(255, round(np.log(len(data) + 1) / LENGTH_STEP))
    first, second, third, fourth = codes.reshape(-1, 4).T
    return f"{length:02x}" + (first << 6 | second << 4 | third << 2 | fourth).tobytes().hex()


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 (``FAR`` apart or more) to 1 (equal)."""
    lengths, codes = [], []
    for text in (one, other):
        pairs = np.frombuffer(bytes.fromhex(text[2:]), dtype=np.uint8)
        lengths.append(int(text[:2], 16))
        codes.append(np.stack([pairs >> 6, pairs >> 4 & 3, pairs >> 2 & 3, pairs & 3]).astype(np.int8))
    apart = APART[np.abs(codes[0] - codes[1])].sum() + abs(lengths[0] - lengths[1])
    return float(1 - min(apart, FAR) / FAR)


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with a fingerprint for each text column in ``columns`` (text column to new
    column), in place of the texts. All rows stay; a null text counts as empty."""
    kept = [c for c in texts.columns if c not in columns and c not in columns.values()]
    schema = texts.select(*kept, *(F.col(c).alias(new) for c, new in columns.items())).schema

    def batches(parts):
        for part in parts:
            digests = [pa.array([digest(t.as_py()) for t in part.column(c)], pa.string()) for c in range(len(kept), part.num_columns)]
            yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *digests], names=schema.names)

    return texts.select(*kept, *columns).mapInArrow(batches, schema)


def likeness_of(one: str, other: str) -> Column:
    """``likeness`` of two fingerprint columns; null if either is null."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(left, right)], dtype="float64")

    return F.pandas_udf(compare, "double")(one, other)
