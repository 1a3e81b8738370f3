"""Compression of vectors to short codes: product quantisation with Ball k-means codebooks.

Vectors are cut into equal parts, and each part position has a codebook of its own. The parts that
an entry holds form a ball around it, whose radius is the distance of its farthest part. Only
entries within twice the radius can take parts from it: its neighbours. A part nearer to its entry
than half the way to the nearest neighbour lies in the stable core and keeps its entry without
further work. Every other part lies in a ring, which says how many of the neighbours, nearest
first, it has to be compared with. This leaves out no entry that could be nearest, so the codes
are the same as with a full search.

All arithmetic is done in whole numbers, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.tables import map_batches, store
from veilstream.llm.vectors import complete_vectors, to_lists, to_matrix, total


def nearest_of_all(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties: the lower index) and squared distance of each point, by a full search."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    code = np.zeros(len(points), np.int64)
    for i, entry in enumerate(entries):
        distance = ((points - entry) ** 2).sum(axis=1)
        nearer = distance < best
        best[nearer], code[nearer] = distance[nearer], i
    return code, best


def nearest_by_balls(points: np.ndarray, entries: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest_of_all``, starting from the entry that each point had before the entries moved."""
    best = ((points - entries[code]) ** 2).sum(axis=1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, code, best)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    far = int(apart.max()) + 1
    apart[(apart > 4 * radius[:, None]) | np.eye(len(entries), dtype=bool)] = far
    order = np.argsort(apart, axis=1, kind="stable")
    # One sorted list of all entries' neighbour distances tells for all points at once how many
    # neighbours of their entry are at most twice as far from it as they are.
    rows = np.arange(len(entries))[:, None] * (far + 1)
    steps = (np.take_along_axis(apart, order, axis=1) + rows).ravel()
    ring = np.searchsorted(steps, np.minimum(4 * best, far - 1) + code * (far + 1), "right") - code * len(entries)
    start, code = code, code.copy()
    moving = np.flatnonzero(ring)
    rank = 0
    while len(moving):
        other = order[start[moving], rank]
        distance = ((points[moving] - entries[other]) ** 2).sum(axis=1)
        nearer = (distance < best[moving]) | ((distance == best[moving]) & (other < code[moving]))
        best[moving[nearer]], code[moving[nearer]] = distance[nearer], other[nearer]
        rank += 1
        moving = moving[ring[moving] > rank]
    return code, best


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its ``parts``.

    Components become ``floor(scale * x)``. Codebooks start from the vectors with the smallest ids
    (a null id comes last; rows with equal ids are taken by their components) and move to the
    rounded-down mean of their parts in each round; entries without parts stay.

    Returns the id, ``code`` (two hexadecimal digits a part), ``error`` (squared distance between
    vector and code), ``label_error`` (the sum of errors of all rows with an equal label, nulls
    together) and ``codebooks_sha256``. Rows with a null vector or with null or non-finite entries
    are left out, as are vectors of another length than most; repeated rows are returned as often
    as they occur. Other columns are neither read nor returned. With fewer vectors than entries the
    codebooks are shorter. The vector length has to be a multiple of ``parts``.
    """
    rows, length = complete_vectors(vectors.select(F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"),
                                                   F.col(vector_column).alias("vector")), "vector")
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    width = length // parts
    whole = lambda values: np.floor(scale * values.astype(np.float64)).astype(np.int64)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = whole(np.array([r["vector"] for r in first]).reshape(len(first), parts, width)).transpose(1, 0, 2)

    def code_with(books: np.ndarray, coded: bool, names: list[str]):
        def run(batch: pa.RecordBatch):
            points = to_matrix(batch.column(2), length)
            points = points if coded else whole(points)
            before = to_matrix(batch.column(3), parts) if coded else None
            codes = np.empty((len(points), parts), np.int64)
            error = np.zeros(len(points), np.int64)
            for p, book in enumerate(books):
                part = np.ascontiguousarray(points[:, p * width:(p + 1) * width])
                codes[:, p], distance = nearest_by_balls(part, book, before[:, p].astype(np.int64)) if coded else nearest_of_all(part, book)
                error += distance
            found = {"vec_id": batch.column(0), "label": batch.column(1), "vector": to_lists(points),
                     "codes": to_lists(codes.astype(np.int16)), "error": pa.array(error)}
            yield pa.RecordBatch.from_arrays([found[name] for name in names], names)
        return run

    kinds = dict(rows.dtypes) | {"vector": "array<long>", "codes": "array<short>", "error": "long"}

    def coded_rows(coded: bool, names: list[str]) -> DataFrame:
        return map_batches(rows, code_with(books, coded, names), ", ".join(f"{name} {kinds[name]}" for name in names))

    size = parts * len(first)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch.column(0), length).reshape(-1, width)
        place = (to_matrix(batch.column(1), parts) + np.arange(parts) * len(first)).ravel()
        order = np.argsort(place, kind="stable")
        held, begin, count = np.unique(place[order], return_index=True, return_counts=True)
        out = np.zeros((size, width + 1), np.int64)
        out[held] = np.column_stack([np.add.reduceat(points[order], begin, axis=0), count])
        return out.ravel()

    for done in range(rounds if len(first) else 0):
        rows = store(coded_rows(done > 0, ["vec_id", "label", "vector", "codes"]), "vector-codes")
        added = total(rows.select("vector", "codes"), sums, size * (width + 1), "long").reshape(parts, len(first), width + 1)
        held = added[:, :, -1:]
        books = np.where(held > 0, added[:, :, :-1] // np.maximum(held, 1), books)
    coded = coded_rows(rounds > 0 and len(first) > 0, ["vec_id", "label", "codes", "error"])
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c.cast("long")), 2, "0")), ""))
    coded = store(coded.select("vec_id", "label", code.alias("code"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
