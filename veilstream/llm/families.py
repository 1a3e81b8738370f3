"""Exact links within families of sets that may be similar.

Every set of shingles is in one family and is shuffled once. A large family is cut into tiles. Each
tile is first compared within itself and with some leaders, which links nearly all of a group of near
copies; what is still apart from the family's largest group is then compared with every tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.components import connected_components
from veilstream.llm.key_filter import key_filter, may_hold
from veilstream.llm.overlap import linked_sets, smallest_reachable
from veilstream.llm.tables import map_batches, store
from veilstream.llm.words import U64, mix, shingle_sets

TILE = 1024  # sets of a family compared in one task
TILE_SHINGLES = 1 << 21  # and their shingles, unless one set alone has more
LEADERS = 32  # sets of a family, on average, that each of its tiles is compared with


def set_hash(grams: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(np.array([mix(grams).sum(dtype=U64) ^ U64(len(grams))], U64)).view(np.int64)[0])


def family_links(members: DataFrame, docs: DataFrame, words: int, threshold_pct: int) -> DataFrame:
    """Links ``(a, b)`` that connect all documents of a family which links of similar sets connect.

    ``members`` has ``family, head, content, n_shingles``: a document that stands for all with its set,
    the hash of the set and its size. ``docs`` has the texts by ``doc_id``.
    """
    wanted = key_filter(members.select("content"), "content")

    def sets(batch: pa.RecordBatch):
        found = [(i, grams) for i, grams in enumerate(shingle_sets(batch.column(1), words))]
        contents = np.array([set_hash(grams) for _, grams in found], np.int64)
        held = np.flatnonzero(may_hold(wanted.value, contents))
        offsets = np.cumsum([0, *(len(found[i][1]) for i in held)]).astype(np.int32)
        grams = np.concatenate([np.zeros(0, U64), *(found[i][1] for i in held)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(held)), pa.array(contents[held]),
                                          pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams))], ["head", "content", "grams"])

    set_of = map_batches(docs.filter("doc_id is not null"), sets, "head long, content long, grams array<long>")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["head", "content"])
        heads, grams = group["head"].to_numpy(), [np.asarray(g) for g in group["grams"]]
        low = smallest_reachable(linked_sets(np.array([len(g) for g in grams]), grams, threshold_pct), heads)
        return pd.DataFrame({"a": heads, "b": low})[heads != low]

    def links_within(placed: DataFrame) -> DataFrame:
        return store(placed.join(set_of, ["head", "content"]).groupBy("family", "row", "tile").applyInPandas(compare, "a long, b long"),
                     "links")

    sizes = members.groupBy("family").agg(F.greatest(F.ceil(F.count(F.lit(1)) / TILE), F.ceil(F.sum("n_shingles") / TILE_SHINGLES))
                                          .cast("int").alias("tiles"), F.count(F.lit(1)).alias("size"))
    own = F.pmod(F.xxhash64("head"), F.col("tiles")).cast("int")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    leads = (F.col("tiles") > 1) & (F.pmod(F.xxhash64("head", F.lit("leader")), F.col("size")) < LEADERS)
    members = members.join(sizes, "family")
    links = links_within(members.select("family", "head", "content", F.lit(0).alias("row"),
                                        F.explode(F.when(leads, every).otherwise(F.array(own))).alias("tile")))
    large = members.filter("tiles > 1")
    if not large.isEmpty():
        large = (large.join(connected_components(links).withColumnRenamed("node", "head"), "head", "left")
                 .withColumn("root", F.coalesce("root", "head")))
        main = (large.groupBy("family", "root").count().groupBy("family")
                .agg(F.max_by("root", F.struct("count", "root")).alias("main")))
        large = store(large.join(main, "family"), "families")
        apart = large.filter("root <> main")
        rows = apart.groupBy("family").agg(F.greatest(F.ceil(F.count(F.lit(1)) / TILE), F.ceil(F.sum("n_shingles") / TILE_SHINGLES))
                                           .cast("int").alias("rows"))
        row = F.pmod(F.xxhash64("head", F.lit("row")), F.col("rows")).cast("int")
        apart = apart.join(rows, "family").select("family", "head", "content", row.alias("row"), F.explode(every).alias("tile"))
        against = large.join(rows, "family").select("family", "head", "content", own.alias("tile"),
                                                    F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"))
        links = links.unionByName(links_within(apart.unionByName(against)))
    return links
