"""Choosing a lookup version by time, and the history of the lookup across versions.

Versions are few beside messages: one per write of the lookup file. Their times are read to the
driver and become one sorted array, in which every message finds its version map-side by binary
search, with no join, however many versions there are.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_steps(versions: DataFrame, ts_col: str = "written_ts", id_col: str = "snapshot_id") -> list:
    """``[(micros, id), ...]`` ordered by time. Times are microseconds since the epoch, so no time
    zone enters the comparison."""
    rows = versions.select(F.unix_micros(ts_col).alias("us"), F.col(id_col)).orderBy("us", id_col).collect()
    return [(r[0], r[1]) for r in rows]


def latest_at_or_before(t: Column, steps: list, default: Column | None = None) -> Column:
    """Value of the latest step whose time is at or before ``t``; ``default`` when none is. Of steps
    at the same time the first counts."""
    default = (F.lit(None) if default is None else default).cast("bigint")
    if not steps:
        return default
    first = {}
    for ts, value in sorted(steps, key=lambda s: s[0]):
        first.setdefault(ts, value)
    times, values = (F.from_json(F.lit(json.dumps(list(x))), "array<bigint>") for x in (first.keys(), first.values()))
    us = F.unix_micros(t)
    strides = F.array(*[F.lit(1 << k) for k in reversed(range(len(first).bit_length()))])
    count = F.aggregate(strides, F.lit(0), lambda n, stride: F.when(F.get(times, n + stride - 1) <= us, n + stride).otherwise(n))
    return F.when(count > 0, F.get(values, count - 1)).otherwise(default)


def assign_version(df: DataFrame, t: Column, versions: DataFrame, out_col: str = "snapshot_id",
                   fallback_first: bool = True, ts_col: str = "written_ts",
                   id_col: str = "snapshot_id") -> DataFrame:
    """Add ``out_col``: the latest version written at or before ``t``.

    When no version is that old, the first version is used if ``fallback_first``, else NULL.
    """
    steps = version_steps(versions, ts_col, id_col)
    first = F.lit(steps[0][1]) if steps and fallback_first else None
    return df.withColumn(out_col, latest_at_or_before(t, steps, first))


def notice_loads(notices: DataFrame, versions: DataFrame) -> DataFrame:
    """Per change notification (redeliveries once, at the earliest time): the version it loads
    and whether that differs from the load of the notice before it."""
    firsts = notices.groupBy("notice_id").agg(F.min("received_ts").alias("received_ts"))
    loads = assign_version(firsts, F.col("received_ts"), versions, fallback_first=False)
    # Notices are a handful of rows per file write; the ordered window runs on that small table.
    w = Window.orderBy("received_ts", "notice_id")
    prev = F.lag("snapshot_id").over(w)
    changed = F.when(F.col("snapshot_id").isNull(), F.lit(False)).otherwise(
        prev.isNull() | (prev != F.col("snapshot_id")))
    return loads.select("notice_id", "received_ts", "snapshot_id", changed.alias("changed"))


def load_steps(loads: DataFrame) -> list:
    """Times at which a notice loaded a version: ``[(received_ts, snapshot_id)]``."""
    return version_steps(loads.filter(F.col("snapshot_id").isNotNull()), "received_ts", "snapshot_id")


def first_later_match(messages: DataFrame, steps: list, records: DataFrame) -> DataFrame:
    """Add the earliest load that knows a message's user and is later than the load the message used.

    ``messages`` have ``publish_ts`` and ``user_id``; ``steps`` are the loads as ``(micros, version)``;
    ``records`` hold the users of these versions. Adds ``resolved_ts, snapshot_id, first_name,
    last_name``, all NULL when no later load knows the user.
    """
    spark = messages.sparkSession
    # A load of the version already in use tells nothing new.
    loads = [(i, us, version) for i, (us, version) in enumerate(steps) if i == 0 or version != steps[i - 1][1]]
    changes = spark.createDataFrame(loads, "i int, us bigint, snapshot_id bigint")
    found = F.struct("i", F.timestamp_micros("us").alias("resolved_ts"), "snapshot_id", "first_name", "last_name")
    # One row per user, as long as the list of version changes.
    known = (records.join(messages.select("user_id").distinct(), "user_id", "left_semi").join(changes, "snapshot_id")
             .groupBy("user_id").agg(F.array_sort(F.collect_list(found)).alias("_known")))
    used = latest_at_or_before(F.col("publish_ts"), [(us, i) for i, us, _ in loads], F.lit(0))
    rows = messages.withColumn("_used", used).join(known, "user_id", "left")
    first = F.get(F.filter("_known", lambda x: x["i"] > F.col("_used")), F.lit(0))
    return (rows.withColumn("_first", first).select(*messages.columns, "_first.resolved_ts", "_first.snapshot_id", "_first.first_name",
                                                    "_first.last_name"))


def _in_order(versions: DataFrame) -> DataFrame:
    """``snapshot_id, idx, prev_id, next_id, next_ts`` of every version; one row per file write."""
    w = Window.orderBy("written_ts", "snapshot_id")
    return versions.select("snapshot_id", (F.row_number().over(w) - 1).alias("idx"), F.lag("snapshot_id").over(w).alias("prev_id"),
                           F.lead("snapshot_id").over(w).alias("next_id"), F.lead("written_ts").over(w).alias("next_ts"))


def tick_versions(spark, min_us: int | None, max_us: int | None, versions: DataFrame,
                  seconds: int = 60) -> DataFrame:
    """One row per tick aligned to ``seconds`` from ``min_us`` to ``max_us`` (epoch microseconds,
    both floored, both included), with the version a reload at that tick reads (NULL before the
    first). Ticks are generated by ``spark.range``, so they are spread over all tasks."""
    if min_us is None or max_us is None:
        return spark.createDataFrame([], "tick_ts timestamp, snapshot_id bigint")
    step = seconds * 1_000_000
    a = min_us - (min_us % step)
    b = max_us - (max_us % step)
    n = (b - a) // step + 1
    ticks = spark.range(n).select(F.timestamp_micros(F.lit(a) + F.col("id") * F.lit(step)).alias("tick_ts"))
    return assign_version(ticks, F.col("tick_ts"), versions, fallback_first=False)


def snapshot_changes(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Users added, removed or renamed between consecutive valid versions."""
    order = _in_order(versions)
    before = (records.join(order.filter("next_id is not null"), "snapshot_id")
              .select(F.col("next_id").alias("to_snapshot"), "user_id", F.col("first_name").alias("f0"),
                      F.col("last_name").alias("l0"), F.lit(True).alias("in0")))
    pairs = order.filter("prev_id is not null").select(F.col("snapshot_id").alias("to_snapshot"), F.col("prev_id").alias("from_snapshot"))
    after = (records.withColumnRenamed("snapshot_id", "to_snapshot").join(pairs, "to_snapshot", "left_semi")
             .select("to_snapshot", "user_id", F.col("first_name").alias("f1"), F.col("last_name").alias("l1"),
                     F.lit(True).alias("in1")))
    both = before.join(after, ["to_snapshot", "user_id"], "full_outer")
    change = (F.when(F.col("in0").isNull(), F.lit("added"))
              .when(F.col("in1").isNull(), F.lit("removed"))
              .when(~F.col("f0").eqNullSafe(F.col("f1")) | ~F.col("l0").eqNullSafe(F.col("l1")), F.lit("changed")))
    return (both.withColumn("change", change).filter(F.col("change").isNotNull()).join(pairs, "to_snapshot")
            .select(F.col("from_snapshot").cast("bigint"), F.col("to_snapshot").cast("bigint"), "user_id", "change"))


def name_changes_by_field(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Per pair of consecutive valid versions, users in both whose first name, last name or both differ."""
    order = _in_order(versions).filter("prev_id is not null")
    pairs = order.select(F.col("prev_id").cast("bigint").alias("from_snapshot"), F.col("snapshot_id").cast("bigint").alias("to_snapshot"))
    after = (records.withColumnRenamed("snapshot_id", "to_snapshot").join(pairs, "to_snapshot")
             .select("from_snapshot", "to_snapshot", "user_id", F.col("first_name").alias("f1"), F.col("last_name").alias("l1")))
    before = records.select(F.col("snapshot_id").alias("from_snapshot"), "user_id", "first_name", "last_name")
    first, last = ~F.col("first_name").eqNullSafe(F.col("f1")), ~F.col("last_name").eqNullSafe(F.col("l1"))
    counts = (before.join(after, ["from_snapshot", "user_id"]).groupBy("to_snapshot")
              .agg(F.count_if(first & ~last).alias("first_only"), F.count_if(last & ~first).alias("last_only"),
                   F.count_if(first & last).alias("both")))
    return (pairs.join(counts, "to_snapshot", "left").select("from_snapshot", "to_snapshot", "first_only", "last_only", "both")
            .fillna(0, ["first_only", "last_only", "both"]))


def lookup_history(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Validity intervals of each user's names over consecutive valid versions (type 2 history)."""
    order = _in_order(versions)
    w = Window.partitionBy("user_id").orderBy("idx")
    df = records.join(order.select("snapshot_id", "idx"), "snapshot_id")
    starts = (F.lag("idx").over(w).isNull() | (F.lag("idx").over(w) != F.col("idx") - 1)
              | ~F.lag("first_name").over(w).eqNullSafe(F.col("first_name"))
              | ~F.lag("last_name").over(w).eqNullSafe(F.col("last_name")))
    runs = (df.withColumn("new_run", starts.cast("int"))
            .withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    grouped = runs.groupBy("user_id", "run").agg(
        F.min_by(F.struct("first_name", "last_name", "written_ts"), F.col("idx")).alias("s"),
        F.max("idx").alias("end_idx"))
    valid_to = F.col("next_ts")
    ends = order.select(F.col("idx").alias("end_idx"), "next_ts")
    return grouped.join(ends, "end_idx").select("user_id", F.col("s.first_name").alias("first_name"),
                          F.col("s.last_name").alias("last_name"),
                          F.col("s.written_ts").alias("valid_from"), valid_to.alias("valid_to"),
                          valid_to.isNull().alias("is_current"))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user_id: greatest updated_ts, then greatest first_name, then last_name (NULL lowest)."""
    best = F.max(F.struct("updated_ts", "first_name", "last_name"))
    return (profiles.groupBy("user_id").agg(best.alias("b"))
            .select("user_id", F.col("b.first_name").alias("first_name"),
                    F.col("b.last_name").alias("last_name"), F.col("b.updated_ts").alias("updated_ts")))


def merge_profiles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge a lookup version into reduced profiles: insert new users, update changed names.

    ``target``: ``user_id, first_name, last_name, updated_ts`` (one row per user).
    ``source``: ``user_id, first_name, last_name, written_ts`` (one row per user).
    """
    t = target.select("user_id", F.col("first_name").alias("tf"), F.col("last_name").alias("tl"),
                      F.col("updated_ts").alias("tu"), F.lit(True).alias("in_t"))
    s = source.select("user_id", F.col("first_name").alias("sf"), F.col("last_name").alias("sl"),
                      F.col("written_ts").alias("su"), F.lit(True).alias("in_s"))
    j = t.join(s, "user_id", "full_outer")
    differs = ~F.col("tf").eqNullSafe(F.col("sf")) | ~F.col("tl").eqNullSafe(F.col("sl"))
    action = (F.when(F.col("in_t").isNull(), F.lit("insert"))
              .when(F.col("in_s").isNotNull() & differs, F.lit("update"))
              .otherwise(F.lit("unchanged")))
    take_source = action.isin("insert", "update")
    return j.select("user_id",
                    F.when(take_source, F.col("sf")).otherwise(F.col("tf")).alias("first_name"),
                    F.when(take_source, F.col("sl")).otherwise(F.col("tl")).alias("last_name"),
                    F.when(take_source, F.col("su")).otherwise(F.col("tu")).alias("updated_ts"),
                    action.alias("action"))
