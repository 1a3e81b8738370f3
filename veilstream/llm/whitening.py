"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

The method turns the tall matrix X of centred rows into a small bidiagonal one, by alternating
products: a left vector Xv has one entry per row and stays in the tasks that hold the rows, where
it is multiplied by X transposed at once. So each step reads the rows once and returns as many
values as a vector has. Every new vector on either side is made orthogonal to all earlier ones.
Left vectors are never stored: each is X times a short vector, and the products of X transposed
with earlier ones are known, which is all that making them orthogonal takes.

Below the rows stands a multiple of the identity matrix, as large as the mean variance. It adds the same
to the variance in every direction, so it leaves the components as they are and is taken off in the
end. Without it, rows that fill less than the whole space would make the steps lose their precision.

The singular values and vectors of the bidiagonal matrix give the principal components of the rows
and the deviation along each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.tables import map_batches, store
from veilstream.llm.vectors import complete_vectors, to_matrix, total

SHIFT = 100_000  # keeps whole-number components positive; it cancels out in every result
_BLOCK = 1 << 19  # components in one stored block of rows: 4 MB
_TINY = 1e-12  # a vector shrunk to this share of the largest one is taken for rounding error


def singular_vectors(product: Callable[[np.ndarray], tuple[float, np.ndarray]], length: int, wanted: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a well-conditioned matrix X and, as columns, their
    right vectors.

    ``product(w)`` gives the squared length of Xw and X transposed times Xw. It is called ``length``
    times: stopping earlier could miss one of several equal values.
    """
    random = np.random.default_rng(1)
    right = np.zeros((length, 0))  # v: orthonormal
    short = np.zeros((length, 0))  # w with Xw = u, where the u are orthonormal
    back = np.zeros((length, 0))  # X transposed times u
    small = np.zeros((length, length))
    v = random.standard_normal(length)
    for step in range(length):
        for _ in range(2):
            v -= right @ (right.T @ v)
        v /= np.linalg.norm(v)
        right = np.column_stack([right, v])
        w = v.copy()
        for _ in range(2):
            w -= short @ (back.T @ w)
        squared, z = product(w)
        alpha = small[step, step] = np.sqrt(squared)
        short, back = np.column_stack([short, w / alpha]), np.column_stack([back, z / alpha])
        v = back[:, -1].copy()
        for _ in range(2):
            v -= right @ (right.T @ v)
        beta = np.linalg.norm(v)
        if beta <= _TINY * alpha:  # the vectors so far span all that X makes of them: take a new direction
            v = random.standard_normal(length)
        elif step + 1 < length:
            small[step, step + 1] = beta
    _, values, rows = np.linalg.svd(small)
    return values[:wanted], right @ rows[:wanted].T


def whiten_vectors(vectors: DataFrame, components: int = 8, scale: int = 1024, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, each scaled to unit variance.

    Entries become whole numbers ``x = floor(scale * entry) + 100000``. Returns a row per vector and
    component, numbered from 1 by falling variance: the id, ``component``, ``n`` (number of
    vectors), ``deviation`` (the sum of ``(n * x - S) ** 2`` over the entries, where S is the sum of x
    over all vectors; exact, as a decimal), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of ``whitened`` is from the identity at
    most).

    Rows with a null vector or with null or non-finite entries are left out, as are vectors of
    another length than most. Components without variance can't be scaled and are not returned, so
    equal vectors give no rows. Repeated rows count, and are returned, as often as they occur. Null
    ids are kept. Other columns are neither read nor returned.
    """
    rows, length = complete_vectors(vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector")), "vector")
    whole = lambda lists: np.floor(scale * to_matrix(lists, length).astype(np.float64)).astype(np.int64) + SHIFT
    high = max(1, _BLOCK // max(1, length))

    def pack(batch: pa.RecordBatch):
        x = whole(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([x[i:i + high].tobytes() for i in range(0, len(x), high)], pa.binary())], ["block"])

    packed = store(map_batches(rows.select("vector"), pack, "block binary"), "whitening")
    unpack = lambda block: np.frombuffer(block.as_py(), np.int64).reshape(-1, length)
    counted = total(packed, lambda batch: sum(np.append(x.sum(axis=0), len(x)) for x in map(unpack, batch.column(0))), length + 1, "long")
    sums, n = counted[:-1], int(counted[-1])
    centred = lambda x: (n * x - sums) / max(n, 1)
    squares = total(packed, lambda batch: sum(np.array([(centred(unpack(block)) ** 2).sum()]) for block in batch.column(0)), 1)[0]
    mean_square = squares / max(length, 1)

    def product(w: np.ndarray) -> tuple[float, np.ndarray]:
        def of_block(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            u = x @ w
            return np.append(x.T @ u, u @ u)
        found = total(packed, lambda batch: sum(of_block(unpack(block)) for block in batch.column(0)), length + 1)
        return found[-1] + mean_square * (w @ w), found[:-1] + mean_square * w

    variances, axes = np.zeros(0), np.zeros((length, 0))
    if squares:
        values, axes = singular_vectors(product, length, min(components, length))
        variances = (values ** 2 - mean_square) / n
        held = variances > _TINY * variances[0]
        variances, axes = variances[held], axes[:, held]
    deviations, k = np.sqrt(variances), len(variances)
    whitened = lambda x: centred(x) @ axes / deviations

    def moments(x: np.ndarray) -> np.ndarray:
        y = whitened(x)
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    checked = total(packed, lambda batch: sum(moments(unpack(block)) for block in batch.column(0)), k * k + k) / max(n, 1)
    mean = checked[k * k:]
    identity_error = float(np.abs(checked[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0))
    explained = variances * n / (squares or 1)

    def project(batch: pa.RecordBatch):
        x = whole(batch.column(1))
        apart = n * x - sums
        if float(np.abs(apart).max(initial=0)) ** 2 * length >= 2.0 ** 62:
            apart = apart.astype(object)  # Python's whole numbers have no bound
        deviation = pa.array([str(d) for d in (apart ** 2).sum(axis=1)], pa.string())
        row = np.repeat(np.arange(len(x)), k)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
             deviation.take(pa.array(row)), pa.array(whitened(x).ravel()), pa.array(np.tile(explained, len(x)))],
            ["vec_id", "component", "deviation", "whitened", "explained"])

    schema = f"vec_id {dict(rows.dtypes)['vec_id']}, component int, deviation string, whitened double, explained double"
    return map_batches(rows, project, schema).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(identity_error).alias("identity_error"))
