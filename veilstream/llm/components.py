"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` return ``(node, root)``: the smallest node each node can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, the smallest node it knows. Each step is one aggregate and one join, both of
    which Spark can split where a node has very many neighbours; the number of steps grows with
    the logarithm of the longest path. Links are stored after every round.
    """
    links = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = store(links.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                                  .alias("a"), F.col("low").alias("b")).filter("a <> b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = now
