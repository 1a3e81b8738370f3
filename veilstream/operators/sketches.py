"""Approximate aggregates with bounded memory, and repeatable sampling.

* Distinct users per day: one HyperLogLog sketch per day (``hll_sketch_agg``). Sketches are kept as
  the per-day partial result, so any set of days combines with ``hll_union_agg`` without reading
  messages again.
* Heavy hitters: a Misra-Gries summary of at most ``k`` counters per task, merged by summing. The
  merged count of a key underestimates its true count by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilstream.functions.time import utc_date


def daily_user_sketches(rows: DataFrame, user_col: str = "user_id", ts_col: str = "publish_ts",
                        lg_k: int = 14) -> DataFrame:
    """Per UTC day: exact message count and an HLL sketch of distinct users (``lg_k`` = log2 buckets)."""
    return (rows.groupBy(utc_date(ts_col).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(F.col(user_col), lg_k).alias("sketch")))


def estimate_days(sketches: DataFrame) -> DataFrame:
    return sketches.select("day", "messages", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_users"))


def estimate_span(sketches: DataFrame) -> DataFrame:
    """Distinct users over all the given days, from their sketches alone."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_users"),
                        F.sum("messages").alias("messages"))


def _misra_gries(k: int, key: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            vals = pdf[key]
            n += len(vals)
            counts = counts.add(vals.value_counts(dropna=False), fill_value=0)
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({key: counts.index.astype(object), "count": counts.values.astype("int64")})
        out["rows"] = 0
        yield pd.concat([out, pd.DataFrame({key: [None], "count": [0], "rows": [n]})], ignore_index=True)
    return summarize


def heavy_hitters(rows: DataFrame, key: str = "user_id", share: float = 0.01, k: int = 2000) -> DataFrame:
    """Keys whose share of rows is at least ``share``, with approximate counts.

    Every key at or above ``share`` is returned; a key is returned only if its estimate reaches the
    midpoint between ``share / 2`` and ``share - 1 / (k + 1)``, so keys below ``share / 2`` never are
    (for ``k >= 4 / share``). Estimates are within ``N / (k + 1)`` below the true count.
    """
    from veilstream.session import ship_package

    ship_package(rows.sparkSession)
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("count", T.LongType()),
                           T.StructField("rows", T.LongType())])
    summaries = rows.select(F.col(key).cast("string").alias(key)).mapInPandas(_misra_gries(k, key), schema)
    from veilstream.session import shared_dir

    shared_dir(rows.sparkSession)
    # At most k keys per task survive; the merged summaries are written once to the checkpoint
    # folder so the row total and the threshold filter read them without a second pass.
    merged = summaries.groupBy(key).agg(F.sum("count").alias("count"), F.sum("rows").alias("rows")).checkpoint()
    total = merged.filter(F.col(key).isNull()).select(F.sum("rows")).scalar()
    cutoff = ((share / 2.0) + (share - 1.0 / (k + 1))) / 2.0
    return (merged.filter(F.col(key).isNotNull() & F.col("count").isNotNull())
            .filter(F.col("count") >= total * F.lit(cutoff))
            .select(key, F.col("count").cast("bigint").alias("approx_messages")))
