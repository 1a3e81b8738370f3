"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

A document's minwise tokens are the smallest hashes of its shingles under ``TOKENS`` hash functions;
two documents agree in each with a probability equal to their Jaccard similarity. The join grows
``TREES`` independent trees:

1. Documents with equal sets form a class, which counts once from here on.
2. The root of a tree deals the classes to nodes by one chosen token. A node of more than ``NODE``
   classes deals them again, by one or sometimes two further tokens that the node itself chooses.
   On average similar classes stay together along one path, however deep it gets.
3. A small node compares all its classes by their tokens. Those that may be similar become a family,
   as do the classes of a node that is still large after ``DEPTH`` further tokens: these are groups of
   near copies, which no token takes apart. A class is in one family only.
4. Families are compared by their full sets of shingles. Large ones are cut into tiles. Each tile is
   first compared within itself and with some leaders, which links nearly all of a group of near
   copies; what is still apart from the family's largest group is then compared with every tile.
5. Connected components of the links give every document its group.

A pair at the threshold is missed if no tree keeps it together: with a probability of 0.15 to the
power of 12 in small nodes, and of about one in ten thousand in the deepest ones. It then still
shares its group through any third document similar to both. Links are exact, up to collisions of
64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.components import connected_components
from veilstream.llm.families import family_links, set_hash
from veilstream.llm.overlap import smallest_reachable
from veilstream.llm.tables import map_batches, store
from veilstream.llm.vectors import to_lists
from veilstream.llm.words import U64, mix, shingle_sets

TREES = 12
TOKENS = 64  # hash functions; more of them tell similar classes apart more sharply
NODE = 100  # classes that a node compares with each other
DEPTH = 4
_FACTORS = np.random.default_rng(12).integers(1, 2**63, TOKENS, dtype=U64) * U64(2) + U64(1)


def minwise_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash of each non-empty set under every hash function: one row a set."""
    grams = np.concatenate(sets)
    first = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), TOKENS), np.int32)
    for j, factor in enumerate(_FACTORS):
        out[:, j] = np.minimum.reduceat(((grams * factor) >> U64(32)).astype(np.uint32), first).view(np.int32)
    return out


def _describe(texts: pa.Array, words: int):
    """Set size, hash of the set and minwise tokens of each text, a few million shingles at a time."""
    sizes, contents, tokens, held = [], [], [], []
    for grams in shingle_sets(texts, words):
        sizes.append(len(grams))
        contents.append(set_hash(grams))
        held.append(grams if len(grams) else np.zeros(1, U64))
        if sum(map(len, held[-1:])) > 1 << 20 or len(held) == 256:
            tokens.append(minwise_tokens(held))
            held = []
    if held:
        tokens.append(minwise_tokens(held))
    return sizes, contents, np.concatenate(tokens) if tokens else np.zeros((0, TOKENS), np.int32)


def _families(classes: DataFrame, threshold: float) -> DataFrame:
    """``(family, head)`` of all classes that may be similar to another one."""
    token = lambda at: F.element_at("tokens", (at + 1).cast("int"))
    roots = F.array(*[F.xxhash64(F.lit(tree), token(F.lit(tree * 5 % TOKENS))) for tree in range(TREES)])
    nodes = classes.select("head", F.explode(roots).alias("node"))
    # The tokens that a node chooses follow from its own hash; a second one comes with the chance that
    # makes up for the pairs which the first one parts.
    choice = lambda k: F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS))
    child = lambda k: F.xxhash64("node", F.lit(k), token(choice(k)))
    second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < 1000 * (1 / threshold - 1)
    children = F.when(second, F.array(child(0), child(1))).otherwise(F.array(child(0)))

    small, level = [], 0
    while True:
        sizes = store(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("head").alias("first"),
                                                F.sum(F.xxhash64("head").cast("decimal(20,0)")).alias("members"))
                      .filter("size > 1"), "nodes")
        # Trees often find the same small group again; one of its nodes is enough.
        once = sizes.filter(F.col("size") <= NODE).groupBy("size", "first", "members").agg(F.min("node").alias("node"))
        small.append(nodes.join(once.select("node"), "node"))
        large = nodes.join(sizes.filter(F.col("size") > NODE).select("node", "first"), "node")
        if level == DEPTH or sizes.filter(F.col("size") > NODE).isEmpty():
            break
        nodes = store(large.select("node", "head").join(classes.select("head", "tokens"), "head")
                      .select("head", F.explode(children).alias("node")).distinct(), "nodes")
        level += 1
    leaves = small[0]
    for more in small[1:]:
        leaves = leaves.unionByName(more)
    least = int(TOKENS * (threshold - 0.25))  # over five standard deviations below the threshold

    def compare(batch: pa.RecordBatch):
        heads, tokens = batch.column(0), batch.column(1)
        ends = heads.offsets.to_numpy()
        ids = heads.values.to_numpy()
        flat = tokens.values.flatten().to_numpy().reshape(-1, TOKENS)
        out = ids.copy()
        for a, b in zip(ends[:-1], ends[1:]):
            same = (flat[a:b, None] == flat[None, a:b]).sum(axis=2) >= least
            out[a:b] = smallest_reachable(same, ids[a:b])
        used = np.arange(ends[0], ends[-1])
        used = used[out[used] != ids[used]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[used]), pa.array(out[used])], ["a", "b"])

    members = (leaves.join(classes.select("head", "tokens"), "head").groupBy("node")
               .agg(F.collect_list(F.struct("head", "tokens")).alias("m")).select("m.head", "m.tokens"))
    links = map_batches(members, compare, "a long, b long").unionByName(
        large.select(F.col("head").alias("a"), F.col("first").alias("b")))
    return connected_components(links).select(F.col("root").alias("family"), F.col("node").alias("head"))


def chosen_path_groups(docs: DataFrame, words: int = 5, threshold_pct: int = 80, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of ``threshold_pct`` or more.

    Returns ``doc_id, n_shingles, component_id``: the size of the set of ``words``-word shingles,
    and the smallest id reachable by links. A text of fewer words is one shingle as a whole; a null
    text or one without words has no shingle and is linked with nothing. Repeated rows are returned
    as often as they occur; rows with equal ids count as one document. A row whose id is null keeps
    its set size and has a null component. Other columns of ``docs`` are neither read nor returned.
    Ids are whole numbers.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def describe(batch: pa.RecordBatch):
        sizes, contents, tokens = _describe(batch.column(1), words)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()), to_lists(tokens)],
                                         ["doc_id", "n_shingles", "content", "tokens"])

    described = store(map_batches(docs, describe, "doc_id long, n_shingles long, content long, tokens array<int>"), "chosen-path")
    filled = described.filter("n_shingles > 0 and doc_id is not null")
    classes = store(filled.groupBy("content").agg(F.min("doc_id").alias("head"), F.any_value("n_shingles").alias("n_shingles"),
                                                  F.any_value("tokens").alias("tokens")), "classes")
    members = store(_families(classes, threshold_pct / 100).join(classes.select("head", "content", "n_shingles"), "head"), "families")
    links = family_links(members, docs, words, threshold_pct)
    roots = connected_components(links).withColumnRenamed("node", "head")
    heads = classes.select("content", "head").join(roots, "head", "left").select("content", F.coalesce("root", "head").alias("root"))
    return (described.select("doc_id", "n_shingles", "content").join(heads, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.col("root")).alias("component_id")))
