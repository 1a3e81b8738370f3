"""Near-duplicate documents: an exact Jaccard join on word n-grams by vertical partitioning.

The global order of n-grams is the order of their 64-bit hashes. It is cut into fragments, and a
document's n-grams fall into one segment per fragment. Two documents with Jaccard similarity of at
least ``t`` differ in at most ``D = (1 - t) / (1 + t) * (|x| + |y|)`` n-grams, hence in at most
``D`` segments, so among any ``D + 1`` filled segments one is equal in both. The join works in
five steps:

1. Documents with the same n-gram set form a class; from here on a class counts once.
2. Each class emits the hashes of its first ``D + 1`` filled segments. Classes that share one are
   put into a cluster under the smallest of them. Counting per segment combines map-side, so a
   segment that very many documents share is no burden.
3. In a cluster, classes are compared by a bitmap that tells for each part of the hash range whether
   an even or odd number of n-grams falls there. Bitmaps differ in no more bits than the sets do in
   n-grams, so pairs beyond ``D`` are ruled out for certain. Pairs that remain form families.
4. In a family, partial overlaps are counted fragment by fragment and summed per pair.
5. Connected components of those links give every document its group.

No link is lost and none is invented, up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.components import connected_components
from veilstream.llm.families import family_links, set_hash
from veilstream.llm.key_filter import key_filter, may_hold
from veilstream.llm.overlap import smallest_reachable
from veilstream.llm.tables import map_batches, store
from veilstream.llm.words import U64, mix, shingle_sets
from veilstream.session import ship_package

TILE = 1024  # classes of a cluster compared with each other at once
MOST_BITS = 1 << 16  # of a bitmap; beyond that many n-grams it rules out fewer pairs
_GROWTH = 1.5  # size classes: sets of up to 1.5 times the smallest size share their fragments


def _most_different(size: int, threshold: float) -> int:
    """The most n-grams by which a set of ``size`` can differ from a set similar to it."""
    return int((1 - threshold) / (1 + threshold) * (size + math.floor(size / threshold + 1e-9)) + 1e-9)


def segment_hashes(grams: np.ndarray, threshold: float) -> np.ndarray:
    """Hashes of the segments by which a set's similar sets can be found.

    Sets near the upper end of their size class are also cut as the next class is. A set that
    fills too few segments emits all of them, the empty ones too.
    """
    size = len(grams)
    if not size:
        return grams
    level = int(math.log(size + 0.5) / math.log(_GROWTH))
    top = _GROWTH ** (level + 1)
    found = []
    for at in (level, level + 1) if size >= threshold * top - 1 else (level,):
        fragments = math.ceil(1.5 * (_most_different(math.ceil(_GROWTH ** (at + 1)), threshold) + 1))
        part = ((grams >> U64(32)) * U64(fragments)) >> U64(32)
        first = np.flatnonzero(np.diff(part, prepend=U64(fragments)))
        sums = np.add.reduceat(mix(grams), first)
        label = part[first] + U64(at << 40)
        need = _most_different(size, threshold) + 1
        found.append(mix(sums[:need] ^ mix(label[:need])))
        if len(first) < need:
            empty = np.setdiff1d(np.arange(fragments, dtype=U64), part[first])
            found.append(mix(mix(empty + U64(at << 40)) + U64(1)))
    return np.concatenate(found)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, U64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def parities(grams: np.ndarray) -> bytes:
    """One bit for each part of the hash range: whether an odd number of n-grams falls there."""
    bits = min(max(64, 1 << max(len(grams) - 1, 0).bit_length()), MOST_BITS)
    return np.packbits((np.bincount((grams & U64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def may_link(sizes: np.ndarray, bitmaps: list[bytes], threshold_pct: int) -> np.ndarray:
    """Which of the sets may be linked, by their sizes and parities: a square matrix of booleans."""
    width = min(map(len, bitmaps)) // 8
    # Longer bitmaps are folded to the length of the shortest, which keeps them parities.
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(b, U64).reshape(-1, width), axis=0) for b in bitmaps])
    differ = np.stack([np.bitwise_count(folded ^ row).sum(axis=1, dtype=np.int64) for row in folded])
    differ = np.maximum(differ, np.abs(sizes[:, None] - sizes[None, :]))
    return (100 + threshold_pct) * differ <= (100 - threshold_pct) * (sizes[:, None] + sizes[None, :])


def _candidates(placed: DataFrame, threshold_pct: int) -> DataFrame:
    """Links ``(a, b)`` between the classes of each part of a cluster that may be similar."""
    ship_package(placed.sparkSession)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []  # rows of a part that the next batch may continue
        for batch in chain(batches, [None]):
            waiting += [batch] if batch is not None else []
            if not waiting:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks()
            part, head, size = (rows.column(i).to_numpy() for i in range(3))
            ends = np.append(np.flatnonzero(np.diff(part)) + 1, [len(part)] if batch is None else np.zeros(0, np.int64))
            bitmaps, low, done = rows.column(3), head.copy(), int(ends[-1]) if len(ends) else 0
            for a, b in zip([0, *ends[:-1]], ends):
                low[a:b] = smallest_reachable(may_link(size[a:b], bitmaps.slice(a, b - a).to_pylist(), threshold_pct), head[a:b])
            found = np.flatnonzero(low[:done] != head[:done])
            waiting = rows.slice(done).to_batches()
            yield pa.RecordBatch.from_arrays([pa.array(head[found]), pa.array(low[found])], ["a", "b"])

    return placed.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold_pct: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of ``threshold_pct`` or more.

    Returns ``doc_id, n_shingles, component_id``: the size of the set of ``words``-word shingles,
    and the smallest id reachable by links. A text of fewer words is one shingle as a whole; a null
    text or one without words has no shingle and is linked with nothing. Repeated rows are returned
    as often as they occur. A row whose id is null keeps its set size and has a null component.
    Other columns of ``docs`` are neither read nor returned. Ids are whole numbers.
    """
    threshold = threshold_pct / 100
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def describe(batch: pa.RecordBatch):
        size, content, segments, bitmaps = [], [], [], []
        for grams in shingle_sets(batch.column(1), words):
            size.append(len(grams))
            content.append(set_hash(grams))
            segments.append(segment_hashes(grams, threshold))
            bitmaps.append(parities(grams))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(content, pa.int64()),
                                          _lists(segments), pa.array(bitmaps, pa.binary())],
                                         ["doc_id", "n_shingles", "content", "segments", "parities"])

    described = store(map_batches(docs, describe, "doc_id long, n_shingles long, content long, segments array<long>, parities binary"),
                      "near-duplicates")
    filled = described.filter("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("content").agg(F.min("doc_id").alias("head"))
    measures = filled.groupBy("content").agg(F.min("doc_id").alias("head"), F.max("n_shingles").alias("n_shingles"),
                                             F.max("parities").alias("parities"))

    emitted = filled.select("content", F.explode("segments").alias("segment"))
    shared = (emitted.groupBy("segment").agg(F.min("content").alias("cluster"), F.max("content").alias("last"))
              .filter("cluster <> last").select("segment", "cluster"))
    shared = store(shared, "near-duplicate-segments")
    found = key_filter(shared, "segment")

    def select(batch: pa.RecordBatch):
        lists = batch.column(1)
        segments = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        held = may_hold(found.value, segments)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[held])), pa.array(segments[held])], ["content", "segment"])

    members = store(map_batches(filled.select("content", "segments"), select, "content long, segment long").join(shared, "segment")
                    .select("cluster", "content").distinct().join(measures, "content"), "near-duplicate-clusters")
    tiles = (members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("head"), F.col("tiles")).cast("int")
    placed = (members.join(tiles, "cluster").withColumn("tile", tile)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select(F.xxhash64("cluster", F.least("tile", "other"), F.greatest("tile", "other")).alias("part"),
                      "head", "n_shingles", "parities"))
    families = connected_components(_candidates(placed, threshold_pct)).select(F.col("root").alias("family"), F.col("node").alias("head"))
    families = store(families.join(members.select("head", "content", "n_shingles").distinct(), "head"), "near-duplicate-families")
    roots = connected_components(family_links(families, docs, words, threshold_pct))
    return (described.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
            .join(roots.withColumnRenamed("node", "head"), "head", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.coalesce("root", "head")).alias("component_id")))
