"""Joins to the latest earlier row of the same key, and cache lifetimes that follow from each other.

Both cut the rows of a key by time, so that a key with most of the rows is no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, facts: DataFrame, key: str, time: str, order: str, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``fact``: the latest of ``facts`` with the same ``key`` and an earlier ``time`` (ties: the
    greatest ``order``), as a struct of all its columns; NULL if there is none.

    Rows and facts of a key and a time bucket are sorted together, where each row sees the last fact
    before it. Only the last fact of each bucket goes on to later buckets.
    """
    bucket = F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000)).alias("_bucket")
    fact_type, row_type = facts.schema.simpleString(), rows.schema.simpleString()
    own = rows.select(F.col(key).alias("_key"), bucket, F.col(time).alias("_time"), F.struct("*").alias("row"), F.lit(None).cast(fact_type).alias("fact"))
    known = facts.select(F.col(key).alias("_key"), bucket, F.col(time).alias("_time"), F.lit(None).cast(row_type).alias("row"), F.struct("*").alias("fact"))
    so_far = (Window.partitionBy("_key", "_bucket").orderBy("_time", F.col("fact").isNotNull(), f"fact.{order}")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = own.unionByName(known).withColumn("fact", F.last("fact", ignorenulls=True).over(so_far)).filter("row is not null")
    last = known.groupBy("_key", "_bucket").agg(F.max_by("fact", F.struct("_time", f"fact.{order}")).alias("last"))
    buckets = own.select("_key", "_bucket").distinct().join(last, ["_key", "_bucket"], "full_outer")
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_key", "_bucket", F.last("last", ignorenulls=True).over(earlier).alias("carried")).filter("carried is not null")
    return near.join(carried, ["_key", "_bucket"], "left").select("row.*", F.coalesce("fact", "carried").alias("fact"))


def cache_hits(lookups: DataFrame, seeds: DataFrame, answered: DataFrame, lifetime_seconds: int, keep) -> DataFrame:
    """Add ``hit`` to each of ``lookups`` (``name, t, msg_id``), in the order of ``t`` and ``msg_id``.

    A cache entry serves its name from ``stored_ts`` on until the lifetime ends. ``seeds`` (``name,
    stored_ts``) are there from the start; a lookup without a live entry adds one if ``answered`` has
    its name. Whether it does depends on the entries added before. But a name gets no second entry
    within a lifetime, so time is cut into spans of one lifetime, and each span needs only the latest
    entry of every name and its own lookups. ``keep(df)`` stores a table and reads it back.
    """
    life = lifetime_seconds * 1_000_000
    us = F.unix_micros("t")
    seeded = seeds.groupBy("name").agg(F.collect_set(F.unix_micros("stored_ts")).alias("_seeds"))
    covered = F.coalesce(F.exists("_seeds", lambda s: (s <= us) & (s > us - life)), F.lit(False))
    rows = keep(lookups.join(seeded, "name", "left").join(answered.select("name", F.lit(True).alias("_answered")).distinct(), "name", "left")
                .select(*lookups.columns, us.alias("_us"), covered.alias("_covered"), F.coalesce("_answered", F.lit(False)).alias("_answered"),
                        F.floor(us / life).alias("_span")))
    asking = rows.filter("_answered and not _covered")
    spans = [r[0] for r in asking.select("_span").distinct().orderBy("_span").collect()]  # one value a lifetime
    entries = None
    for span in spans:
        here = asking.filter(F.col("_span") == span)
        if entries is not None:
            live = entries.filter(F.col("_span") == span - 1).select("name", F.col("_at._us").alias("_last"))
            here = here.join(live, "name", "left").filter(F.coalesce(F.col("_us") >= F.col("_last") + life, F.lit(True)))
        added = keep(here.groupBy("name").agg(F.min(F.struct("_us", "msg_id")).alias("_at")).withColumn("_span", F.lit(span)))
        entries = added if entries is None else entries.unionByName(added)
    if entries is None:
        return rows.select(*lookups.columns, F.col("_covered").alias("hit"))
    own = entries.select("name", "_span", F.col("_at").alias("_own"))
    before = entries.select("name", (F.col("_span") + 1).alias("_span"), F.col("_at._us").alias("_before"))
    served = (F.struct("_us", "msg_id") > F.col("_own")) | (F.col("_before") > F.col("_us") - life)
    return (rows.join(own, ["name", "_span"], "left").join(before, ["name", "_span"], "left")
            .select(*lookups.columns, (F.col("_covered") | F.coalesce(served, F.lit(False))).alias("hit")))
