"""Enrichment of accepted messages from the lookup file, the user table and the name service.

Each ``*_rows`` function is the per-batch logic a stream job applies to every micro-batch; on a
whole table it gives the final result of the stream. The lookup version a message uses is chosen
by time (load time, processing bucket, window tick or change notification).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilstream.functions import json as J
from veilstream.functions.time import floor_ts, utc_hour
from veilstream.operators import enrich as E
from veilstream.operators import lookup as L
from veilstream.operators import validate as V
from veilstream.operators.asof import cache_hits, latest_before
from veilstream.plans.lookups import DEFAULT_VERSION, lines, lookup_version
from veilstream.session import keep_table
from veilstream.sources import lookup_file as LF
from veilstream.sources.tables import NAME_SUBSCRIPTION, USER_SUBSCRIPTION, read_table

FILE_COLUMNS = ["msg_id", "publish_ts", "user_id", "event", "payload", "matched", "first_name",
                "last_name", "user_name"]
TABLE_COLUMNS = ["msg_id", "publish_ts", "user_id", "event", "payload", "matched", "first_name", "last_name"]
SERVICE_COLUMNS = ["msg_id", "publish_ts", "first_name", "last_name", "payload", "status", "gender", "probability"]

# Reply-cache parameters of the cached service jobs: the run's clock and the entry lifetime.
CACHE_AS_OF = _dt.datetime(2024, 4, 1, 0, 0, 0)
CACHE_TTL_SECONDS = 86400


def as_of_utc(value: _dt.datetime) -> F.Column:
    """A UTC wall-clock instant as a timestamp literal, independent of the session time zone."""
    epoch = _dt.datetime(1970, 1, 1)
    return F.timestamp_micros(F.lit(int((value - epoch).total_seconds() * 1_000_000)))


def user_rows(messages: DataFrame) -> DataFrame:
    """Accepted user event messages (one per msg_id) with user_id and event text."""
    return E.user_messages(V.valid_messages(messages, USER_SUBSCRIPTION))


def file_rows(messages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Enrich accepted user messages from one lookup version."""
    return E.enrich_from_lookup(user_rows(messages), lookup).select(*FILE_COLUMNS)


def versioned_rows(messages: DataFrame, lookup_lines: DataFrame, pick, rows: DataFrame | None = None) -> DataFrame:
    """Enrich from the version ``pick(rows, versions)`` assigns to each message."""
    versions = LF.valid_versions(lookup_lines)
    records = LF.records_of_versions(lookup_lines, [sid for _, sid in L.version_steps(versions)])
    rows = pick(user_rows(messages) if rows is None else rows, versions)
    return E.enrich_from_lookup(rows, records, by_version=True)


def enrich_file_batch(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return file_rows(read_table(spark, data_dir, "messages"), lookup_version(spark, data_dir, version))


def periodic_rows(messages: DataFrame, lookup_lines: DataFrame, seconds: int = 60) -> DataFrame:
    """Each message uses the version current at the start of its processing-time bucket."""
    def pick(rows, versions):
        return L.assign_version(rows, floor_ts("received_ts", seconds), versions)
    return versioned_rows(messages, lookup_lines, pick).select(*FILE_COLUMNS, "snapshot_id")


def windowed_rows(messages: DataFrame, lookup_lines: DataFrame, window_s: int = 20, tick_s: int = 60) -> DataFrame:
    """Each message's event-time window joins the version read at its tick."""
    def pick(rows, versions):
        return L.assign_version(rows.withColumn("window_start", floor_ts("publish_ts", window_s)),
                                floor_ts("publish_ts", tick_s), versions)
    return versioned_rows(messages, lookup_lines, pick).select(*FILE_COLUMNS, "window_start", "snapshot_id")


def on_change_pick(notices: DataFrame):
    def pick(rows, versions):
        steps = L.load_steps(L.notice_loads(notices, versions))
        first = F.lit(steps[0][1]) if steps else None
        return rows.withColumn("snapshot_id", L.latest_at_or_before(F.col("publish_ts"), steps, first))
    return pick


def on_change_rows(messages: DataFrame, lookup_lines: DataFrame, notices: DataFrame) -> DataFrame:
    """Each message uses the load of the latest change notification at or before it."""
    return versioned_rows(messages, lookup_lines, on_change_pick(notices)).select(*FILE_COLUMNS, "snapshot_id")


def enrich_periodic_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return periodic_rows(read_table(spark, data_dir, "messages"), lines(spark, data_dir))


def enrich_windowed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return windowed_rows(read_table(spark, data_dir, "messages"), lines(spark, data_dir))


def enrich_on_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_change_rows(read_table(spark, data_dir, "messages"), lines(spark, data_dir),
                          read_table(spark, data_dir, "file_notices"))


def enrich_strict(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Enrich from one lookup version and fail, writing nothing, if any user is unknown."""
    return E.require_all_matched(enrich_file_batch(spark, data_dir, version))


def enrichment_match_rate_by_event(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Messages per event type and outcome: matched, unknown or rejected."""
    tagged = V.tag_messages(read_table(spark, data_dir, "messages")).select(
        "msg_id", "received_ts", "subscription", "status", F.col("key_value").alias("user_id"),
        J.field_text(F.col("parsed"), "event").alias("event"))
    firsts = V.first_deliveries(tagged).filter(F.col("subscription") == USER_SUBSCRIPTION)
    ok, err = V.split_ok_err(firsts)
    enriched = E.enrich_from_lookup(ok, lookup_version(spark, data_dir, version))
    outcomes = (enriched.select("event", F.when(F.col("matched"), "matched").otherwise("unknown").alias("outcome"))
                .unionByName(err.select(F.lit(None).cast("string").alias("event"), F.lit("rejected").alias("outcome"))))
    return outcomes.groupBy("event", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def unknown_user_report(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """User ids the lookup does not know, with message counts and first and last times."""
    rows = V.user_keys(read_table(spark, data_dir, "messages"))
    return (E.enrich_from_lookup(rows, lookup_version(spark, data_dir, version)).filter(~F.col("matched"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"),
                                    F.min("publish_ts").alias("first_ts"), F.max("publish_ts").alias("last_ts")))


def snapshot_usage_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages served from each lookup version by the change-driven job, and how many matched."""
    rows = V.user_keys(read_table(spark, data_dir, "messages"))
    enriched = versioned_rows(None, lines(spark, data_dir), on_change_pick(read_table(spark, data_dir, "file_notices")), rows)
    return (enriched.groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("matched").alias("matched"),
                 F.min("publish_ts").alias("first_ts"), F.max("publish_ts").alias("last_ts")))


def hold_until_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted user messages published before the first lookup load, with their release."""
    versions = LF.valid_versions(lines(spark, data_dir))
    steps = L.load_steps(L.notice_loads(read_table(spark, data_dir, "file_notices"), versions))
    rows = V.user_keys(read_table(spark, data_dir, "messages"))
    if not steps:
        return rows.select("msg_id", "publish_ts", F.lit(None).cast("timestamp").alias("released_ts"),
                           F.lit(None).cast("bigint").alias("snapshot_id"))
    first_us, first_id = steps[0]
    released = F.timestamp_micros(F.lit(first_us))
    return (rows.filter(F.unix_micros("publish_ts") < F.lit(first_us))
            .select("msg_id", "publish_ts", released.alias("released_ts"), F.lit(first_id).cast("bigint").alias("snapshot_id")))


def table_rows(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    return E.enrich_from_table(user_rows(messages), profiles).select(*TABLE_COLUMNS)


def enrich_table_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_rows(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "user_profiles"))


def name_rows(messages: DataFrame) -> DataFrame:
    return E.name_messages(V.valid_messages(messages, NAME_SUBSCRIPTION))


def service_rows(messages: DataFrame, replies: DataFrame) -> DataFrame:
    return E.enrich_from_service(name_rows(messages), replies).select(*SERVICE_COLUMNS)


def enrich_service_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_rows(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "name_service"))


def service_cached_rows(messages: DataFrame, replies: DataFrame, cache: DataFrame,
                        as_of: F.Column, ttl_seconds: int = CACHE_TTL_SECONDS) -> tuple[DataFrame, DataFrame]:
    enriched, new_entries = E.enrich_from_service_cached(name_rows(messages), replies, cache, as_of, ttl_seconds)
    return enriched.select(*SERVICE_COLUMNS, "from_cache"), new_entries


def enrich_service_cached_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, _ = service_cached_rows(read_table(spark, data_dir, "messages"),
                                      read_table(spark, data_dir, "name_service"),
                                      read_table(spark, data_dir, "reply_cache"), as_of_utc(CACHE_AS_OF))
    return enriched


def service_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct first name: the cache key, the percent-encoded request parameter, messages."""
    names = name_rows(read_table(spark, data_dir, "messages"))
    return (names.groupBy("first_name").agg(F.count(F.lit(1)).alias("messages"))
            .select("first_name", E.cache_key(F.col("first_name")).alias("cache_key"),
                    E.name_param(F.col("first_name")).alias("name_param"), "messages"))


def gender_share_of_name_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accepted name messages per returned gender, failed calls included."""
    counts = enrich_service_batch(spark, data_dir).groupBy("gender").agg(F.count(F.lit(1)).alias("messages"))
    # One row per gender value: the total is a window over that small table, in the same job.
    total = F.sum("messages").over(Window.partitionBy())
    return counts.select("gender", "messages", (F.col("messages") / total).alias("share"))


def cache_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and messages the reply cache would serve, find expired, or find absent."""
    names = name_rows(read_table(spark, data_dir, "messages"))
    outcomes = E.cache_outcomes(names, read_table(spark, data_dir, "reply_cache"), as_of_utc(CACHE_AS_OF),
                                CACHE_TTL_SECONDS)
    per_name = names.groupBy("first_name").agg(F.count(F.lit(1)).alias("n"))
    return (outcomes.join(per_name, "first_name").groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("names"), F.sum("n").alias("messages")))


def reply_cache_refresh(spark: SparkSession, data_dir: str, cache_dir: str | None = None) -> DataFrame:
    """The reply cache after one cached run: expired entries dropped, fetched replies added.

    The new cache is written as the next version of the cache table, so readers switch from the
    old cache to the new one in one step.
    """
    from veilstream.session import run_dir
    from veilstream.storage import VersionedTable

    as_of = as_of_utc(CACHE_AS_OF)
    cache = read_table(spark, data_dir, "reply_cache")
    _, new_entries = service_cached_rows(read_table(spark, data_dir, "messages"),
                                         read_table(spark, data_dir, "name_service"), cache, as_of)
    table = VersionedTable(spark, cache_dir or f"{run_dir(spark, 'reply-cache')}/reply_cache")
    table.replace(E.refreshed_cache(cache, new_entries, as_of, CACHE_TTL_SECONDS))
    return table.read()


def lookup_coverage_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid lookup version: distinct users of accepted user messages it knows, and their
    messages, to estimate how much a reload would change the match rate.

    Message users are reduced to one row per user before the join, so the join sees each user once
    per version however many messages the user sent.
    """
    per_user = V.user_keys(read_table(spark, data_dir, "messages")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"))
    records = LF.lookup_records(lines(spark, data_dir)).select("snapshot_id", "user_id", "written_ts")
    versions = LF.valid_versions(lines(spark, data_dir))
    known = records.join(per_user, "user_id").groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("known_users"), F.sum("n").alias("known_messages"))
    message_users = per_user.select(F.count(F.lit(1))).scalar()
    all_messages = per_user.select(F.sum("n")).scalar()
    return (versions.join(known, "snapshot_id", "left")
            .select("snapshot_id", "written_ts", F.coalesce("known_users", F.lit(0)).alias("known_users"),
                    message_users.alias("message_users"),
                    F.coalesce("known_messages", F.lit(0)).cast("bigint").alias("known_messages"),
                    all_messages.cast("bigint").alias("messages")))


def attribute_purchases_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the user's latest e-mail click before it, for revenue reports per campaign."""
    parsed = F.col("parsed")
    tagged = V.tag_messages(read_table(spark, data_dir, "messages")).select(
        "msg_id", "received_ts", "publish_ts", "subscription", "status", F.col("key_value").alias("user_id"),
        J.field_text(parsed, "event").alias("event"), J.field_number(parsed, "amount").alias("amount"),
        J.nested_string(parsed, "props", "campaign").alias("campaign"))
    # The few columns and events that matter are stored once; the join reads them several times.
    wanted = (F.col("event") == "purchase") | ((F.col("event") == "email_click") & F.col("campaign").isNotNull())
    events = keep_table(V.first_deliveries(tagged).filter((F.col("subscription") == USER_SUBSCRIPTION) & (F.col("status") == "ok") & wanted)
                        .select("msg_id", "publish_ts", "user_id", "event", "amount", "campaign"), "events")
    purchases = events.filter("event = 'purchase'").select("msg_id", "user_id", "publish_ts", "amount")
    clicks = events.filter("event = 'email_click'").select("msg_id", "user_id", "publish_ts", "campaign")
    return (latest_before(purchases, clicks, "user_id", "publish_ts", "msg_id")
            .select("msg_id", "user_id", "publish_ts", "amount", F.col("fact.msg_id").alias("click_msg_id"), "fact.campaign"))


def cache_hit_rate_over_time(spark: SparkSession, data_dir: str, lifetime_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Per hour of the enrichment run, the share of name lookups served from the reply cache.

    The run starts with the stored replies and adds those it fetches, so it shows what a lifetime
    would have saved.
    """
    tagged = V.tag_messages(read_table(spark, data_dir, "messages")).select("msg_id", "received_ts", "subscription", "status",
                                                                           F.col("key_value").alias("name"))
    lookups = (V.first_deliveries(tagged).filter((F.col("subscription") == NAME_SUBSCRIPTION) & (F.col("status") == "ok"))
               .select("name", F.col("received_ts").alias("t"), "msg_id"))
    prefix = E.cache_key(F.lit(""))
    seeds = (read_table(spark, data_dir, "reply_cache").filter(F.startswith("cache_key", prefix))
             .select(F.substring("cache_key", F.length(prefix) + 1, F.length("cache_key")).alias("name"), "stored_ts"))
    answered = read_table(spark, data_dir, "name_service").filter("status = 200").select("name")
    rows = cache_hits(lookups, seeds, answered, lifetime_seconds, lambda df: keep_table(df, "cache-hits"))
    return (rows.groupBy(utc_hour("t").alias("hour")).agg(F.count(F.lit(1)).alias("lookups"), F.count_if("hit").alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("lookups")))
