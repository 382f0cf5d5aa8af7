"""Fitting a model on a bounded sample, inside one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def fitted(sample: DataFrame, fit: Callable[[Iterator[tuple]], object]) -> object:
    """What ``fit`` makes of the rows of ``sample``. The rows meet in one task and only the model comes
    back, so ``sample`` must be bounded, in rows and in the length of its texts."""

    def run(parts):
        rows = (tuple(value.as_py() for value in row) for part in parts for row in zip(*part.columns))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], names=["model"])

    return pickle.loads(sample.repartition(1).mapInArrow(run, "model binary").first()["model"])
