"""Sharding by vector bin packing.

Shards are to be equal in bytes, tokens and rows at once. Rows with equal texts are a group and
stay together. Groups are gathered into units by hash, of which there are so few that their sizes
fit anywhere, and so many that a unit is small beside a shard. Units are placed one by one, large
ones first, each on the shard where the dot product of its size and the shard's residual capacity
is highest, among those that it still fits into.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.operators.paging import add_ordinals
from veilstream.session import run_dir

UNITS_PER_SHARD = 1024
LARGE = 0.25  # a group above this part of a shard is a unit of its own, or several if it is above a whole shard


def pack_units(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every unit. ``sizes`` has a row per unit and a column per dimension."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards  # 1: as much as a shard is due
    left = np.ones((shards, sizes.shape[1]))
    out = np.zeros(len(sizes), np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -share.max(axis=1))):
        fits = (left >= share[i] - 1e-12).all(axis=1)
        gain = left @ share[i]
        # If it fits nowhere, it goes where it exceeds the capacity least.
        out[i] = np.argmax(np.where(fits, gain, -np.inf)) if fits.any() else np.argmax((left - share[i]).min(axis=1))
        left[out[i]] -= share[i]
    return out


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` the row's place in its shard, from 0
    without gaps, by ascending id. Equal texts share a shard, unless they exceed
    a whole one: then they are dealt over several units by id. A null text counts as empty. No
    rows give no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
                       F.size(F.split(F.coalesce(F.col(text_column), F.lit("")), " ")).cast("long").alias("tokens"))
    units = shards * UNITS_PER_SHARD
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    if not total[2]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    part = F.greatest(F.sum("size") / total[0], F.sum("tokens") / total[1], F.count(F.lit(1)) / total[2])
    # At most 3 * shards / LARGE groups can be as large as that.
    large = (rows.groupBy("group").agg((part * shards).alias("share")).filter(F.col("share") > LARGE)
             .select("group", F.when(F.col("share") > 1, F.ceil(F.col("share") * 64)).otherwise(1).alias("cuts")))
    unit = F.when(F.col("cuts").isNull(), F.pmod("group", F.lit(units))).when(F.col("cuts") == 1, F.col("group")).otherwise(
        units + F.pmod(F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), F.col("cuts"))), F.lit(units)))
    placed = rows.join(F.broadcast(large), "group", "left").withColumn("unit", unit)
    sizes = (placed.groupBy("unit").agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).orderBy("unit").collect())
    of = pack_units(np.array([r[1:] for r in sizes], float), shards)
    shard_of = docs.sparkSession.createDataFrame([(r[0], int(s)) for r, s in zip(sizes, of)], "unit long, shard int")
    placed = (placed.join(F.broadcast(shard_of), "unit").select("doc_id", "size", "text_crc32", "shard"))
    ordered = add_ordinals(placed, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")], f"{run_dir(docs.sparkSession, 'shards')}/order")
    first = ordered.groupBy("shard").agg(F.min("ordinal").alias("first"))
    return (ordered.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("ordinal") - F.col("first")).alias("slot")))
