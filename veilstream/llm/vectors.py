"""Vectors of list columns as numpy matrices, and sums over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.session import ship_package


def complete_vectors(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has finite entries only, and the length of these vectors.

    Rows with a null vector, or with a null or non-finite entry, are left out. So are vectors of
    another length than most (on a tie, than the longest). Without any row the length is 0.
    """
    finite = df.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(
        column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    lengths = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    return finite.filter(F.size(column) == length), length


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column whose lists all have ``width`` entries."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))


def total(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """Sum of the vectors of ``size`` values that ``measure`` gives for the batches of ``df``.

    Every task adds up its own batches. The sums meet in a few tasks that each hold some of the
    positions, so that no more than ``size`` values reach the caller.
    """
    ship_package(df.sparkSession)
    place = np.arange(size, dtype=np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = None
        for batch in batches:
            value = measure(batch)
            added = value if added is None else added + value
        if added is not None:
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(added)], ["place", "value"])

    parts = df.mapInArrow(run, f"place int, value {kind}").repartition(4, "place")
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r["place"]] = r["value"]
    return out
