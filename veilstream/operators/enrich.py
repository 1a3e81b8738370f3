"""Enrichment joins: add lookup columns to accepted messages, one output row per message.

Every lookup is a left equi-join on the key (and on the lookup version where several versions are
in play). The lookup side is reduced to one row per key first, so repeated lookup rows never
multiply messages. Spark picks the join: adaptive execution broadcasts a lookup whose measured size
is small and keeps a sort-merge join with skew splitting otherwise, so a user that sends a third of
all messages is split across tasks instead of landing on one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilstream.functions import json as J
from veilstream.operators.lookup import latest_profiles

UNKNOWN = "unknown"


def user_name(first: Column, last: Column, matched: Column) -> Column:
    """``first last`` on a hit (NULL parts as empty text), ``unknown`` on a miss."""
    return F.when(matched, F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))\
        .otherwise(F.lit(UNKNOWN))


def user_messages(valid: DataFrame) -> DataFrame:
    """Accepted user event messages in the shape the enrichment jobs share."""
    return valid.select("msg_id", "publish_ts", "received_ts", F.col("key_value").alias("user_id"),
                        J.field_text(F.col("parsed"), "event").alias("event"), "payload")


def enrich_from_lookup(messages: DataFrame, lookup: DataFrame, by_version: bool = False) -> DataFrame:
    """Left-join user messages to lookup records; adds ``matched, first_name, last_name, user_name``.

    ``lookup``: ``user_id, first_name, last_name`` (plus ``snapshot_id`` when ``by_version``), unique
    on its key. A hit with NULL names still matches.
    """
    keys = ["snapshot_id", "user_id"] if by_version else ["user_id"]
    lk = lookup.select(*keys, F.col("first_name").alias("_lf"), F.col("last_name").alias("_ll"),
                       F.lit(True).alias("_hit"))
    j = messages.join(lk, keys, "left")
    matched = F.coalesce(F.col("_hit"), F.lit(False))
    return (j.withColumn("matched", matched)
            .withColumn("first_name", F.col("_lf")).withColumn("last_name", F.col("_ll"))
            .withColumn("user_name", user_name(F.col("_lf"), F.col("_ll"), matched))
            .drop("_lf", "_ll", "_hit"))


def to_key_value(df: DataFrame, key: str, values: list[str], name: str = "value") -> DataFrame:
    """Project a record to its key and a struct of the value fields."""
    return df.select(key, F.struct(*values).alias(name))


def require_all_matched(enriched: DataFrame) -> DataFrame:
    """Fail the whole job if any message's user is unknown, naming one such user.

    The check runs as one aggregate before anything is written; the rows come back only when it
    passes.
    """
    bad = enriched.filter(~F.col("matched")).select("user_id").limit(1).collect()
    if bad:
        raise LookupError(f"user not in lookup: {bad[0]['user_id']!r}")
    return enriched


def enrich_from_table(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the matching user table row's names; the table may hold several rows per user."""
    lk = latest_profiles(profiles).select("user_id", "first_name", "last_name")
    return enrich_from_lookup(messages, lk).drop("user_name")


# ---------------------------------------------------------------------------------------------
# Cache of table lookups, keyed by user id with its stored time.

CACHE_SCHEMA = "user_id string, found boolean, first_name string, last_name string, stored_ts timestamp"


def live_cache(cache: DataFrame, as_of: Column, ttl_seconds: int) -> DataFrame:
    """Latest entry per key stored within the lifetime before ``as_of``."""
    live = cache.filter(F.col("stored_ts") > as_of - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
    best = F.max_by(F.struct("found", "first_name", "last_name", "stored_ts"), F.col("stored_ts"))
    return (live.groupBy("user_id").agg(best.alias("e"))
            .select("user_id", "e.found", "e.first_name", "e.last_name", "e.stored_ts"))


def enrich_from_table_cached(messages: DataFrame, profiles: DataFrame, cache: DataFrame,
                             as_of: Column, ttl_seconds: int = 86400) -> tuple[DataFrame, DataFrame]:
    """Enrich from live cache entries, looking up only the keys the cache cannot serve.

    Returns ``(enriched, new_entries)``; new entries hold every looked-up key, hits and misses,
    stored at ``as_of``. The table read is restricted to the missing keys by a semi-join.
    """
    live = live_cache(cache, as_of, ttl_seconds)
    keys = messages.select("user_id").distinct()
    missing = keys.join(live.select("user_id"), "user_id", "left_anti")
    table = latest_profiles(profiles.join(missing, "user_id", "left_semi"))
    fetched = (missing.join(table.select("user_id", "first_name", "last_name", F.lit(True).alias("_f")),
                            "user_id", "left")
               .select("user_id", F.coalesce("_f", F.lit(False)).alias("found"), "first_name", "last_name",
                       as_of.alias("stored_ts")))
    served = live.select("user_id", "found", "first_name", "last_name").unionByName(
        fetched.select("user_id", "found", "first_name", "last_name"))
    lk = served.filter("found").select("user_id", "first_name", "last_name")
    return enrich_from_lookup(messages, lk).drop("user_name"), fetched


# ---------------------------------------------------------------------------------------------
# Name-statistics service and its reply cache.

def cache_key(name: Column) -> Column:
    """The key a reply is stored under: ``entity_id: <name>``."""
    return F.concat(F.lit("entity_id: "), name)


def name_param(name: Column) -> Column:
    """Percent-encoding of the name's UTF-8 bytes; only ``A-Z a-z 0-9 - _ . ~`` stay as they are."""
    hexed = F.hex(F.encode(name, "UTF-8"))
    pairs = F.regexp_extract_all(hexed, F.lit("(..)"), 1)
    unreserved = r"^(4[1-9A-F]|5[0-9A]|6[1-9A-F]|7[0-9A]|3[0-9]|2D|5F|2E|7E)$"
    enc = F.transform(pairs, lambda h: F.when(F.regexp(h, F.lit(unreserved)), F.decode(F.unhex(h), "UTF-8"))
                      .otherwise(F.concat(F.lit("%"), h)))
    return F.array_join(enc, "")


def name_messages(valid: DataFrame) -> DataFrame:
    """Accepted name messages: ``msg_id, publish_ts, first_name, last_name, payload``."""
    return valid.select("msg_id", "publish_ts", F.col("key_value").alias("first_name"),
                        J.field_text(F.col("parsed"), "last_name").alias("last_name"), "payload")


def service_replies(names: DataFrame, replies: DataFrame) -> DataFrame:
    """One reply per distinct name: ``first_name, status, gender, probability``.

    ``replies`` is the service's answer per name (``name, status, gender, probability``); a name
    without a reply is a failed call (status NULL). Each distinct name is asked once.
    """
    asked = names.select("first_name").distinct()
    r = replies.select(F.col("name").alias("first_name"), "status", "gender", "probability")
    return asked.join(r, "first_name", "left")


def apply_fallback(status: Column, gender: Column, probability: Column) -> tuple[Column, Column]:
    """Values kept on a row: the reply's on status 200, else gender ``unknown`` and no probability."""
    ok = F.coalesce(status == 200, F.lit(False))
    return (F.when(ok, gender).otherwise(F.lit(UNKNOWN)), F.when(ok, probability))


def enrich_from_service(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``status, gender, probability`` from one service call per distinct first name."""
    rep = service_replies(messages, replies)
    g, p = apply_fallback(F.col("status"), F.col("gender"), F.col("probability"))
    rep = rep.select("first_name", "status", g.alias("gender"), p.alias("probability"))
    return messages.join(rep, "first_name", "left")


def parse_reply(reply: Column) -> tuple[Column, Column]:
    """Gender text and probability of a stored JSON reply."""
    v = F.try_parse_json(reply)
    return (F.try_variant_get(v, "$.gender", "string"), F.try_variant_get(v, "$.probability", "double"))


def live_replies(cache: DataFrame, as_of: _dt.datetime | Column, ttl_seconds: int = 86400) -> DataFrame:
    """Latest live reply per cache key: ``cache_key, gender, probability, stored_ts``."""
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of)
    live = cache.filter(F.col("stored_ts") > as_of - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS"))
    best = F.max_by(F.struct("reply", "stored_ts"), F.col("stored_ts"))
    g, p = parse_reply(F.col("e.reply"))
    return (live.groupBy("cache_key").agg(best.alias("e"))
            .select("cache_key", g.alias("gender"), p.alias("probability"), F.col("e.stored_ts").alias("stored_ts")))


def cache_outcomes(names: DataFrame, cache: DataFrame, as_of: Column, ttl_seconds: int = 86400) -> DataFrame:
    """Per distinct first name: ``hit`` (live entry), ``expired`` (only old entries) or ``absent``."""
    per_key = (cache.groupBy("cache_key")
               .agg(F.max("stored_ts").alias("newest")))
    live_after = as_of - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    asked = names.select("first_name").distinct().withColumn("cache_key", cache_key(F.col("first_name")))
    j = asked.join(per_key, "cache_key", "left")
    outcome = (F.when(F.col("newest").isNull(), F.lit("absent"))
               .when(F.col("newest") > live_after, F.lit("hit")).otherwise(F.lit("expired")))
    return j.select("first_name", outcome.alias("outcome"))


def enrich_from_service_cached(messages: DataFrame, replies: DataFrame, cache: DataFrame,
                               as_of: Column, ttl_seconds: int = 86400) -> tuple[DataFrame, DataFrame]:
    """Serve names with a live cached reply from the cache; call the service for the rest.

    Returns ``(enriched, new_entries)``. New entries are the status-200 replies fetched in this run,
    stored at ``as_of``; fallbacks are never cached.
    """
    live = live_replies(cache, as_of, ttl_seconds)
    asked = messages.select("first_name").distinct().withColumn("cache_key", cache_key(F.col("first_name")))
    hits = asked.join(live, "cache_key", "inner").select("first_name", "gender", "probability")
    misses = asked.join(live.select("cache_key"), "cache_key", "left_anti").select("first_name")
    fetched = service_replies(misses, replies)
    g, p = apply_fallback(F.col("status"), F.col("gender"), F.col("probability"))
    answers = (hits.select("first_name", F.lit(None).cast("int").alias("status"), "gender", "probability",
                           F.lit(True).alias("from_cache"))
               .unionByName(fetched.select("first_name", "status", g.alias("gender"), p.alias("probability"),
                                           F.lit(False).alias("from_cache"))))
    enriched = messages.join(answers, "first_name", "left")
    new_entries = (fetched.filter(F.col("status") == 200)
                   .select(cache_key(F.col("first_name")).alias("cache_key"), "gender", "probability",
                           as_of.alias("stored_ts")))
    return enriched, new_entries


def refreshed_cache(cache: DataFrame, new_entries: DataFrame, as_of: Column, ttl_seconds: int = 86400) -> DataFrame:
    """The cache after a run: expired entries dropped, new replies added, one entry per key."""
    kept = live_replies(cache, as_of, ttl_seconds)
    both = kept.unionByName(new_entries.select("cache_key", "gender", "probability", "stored_ts"))
    best = F.max_by(F.struct("gender", "probability", "stored_ts"), F.col("stored_ts"))
    return (both.groupBy("cache_key").agg(best.alias("e"))
            .select("cache_key", "e.gender", "e.probability", "e.stored_ts"))


def reply_json(gender: Column, probability: Column, name: Column) -> Column:
    """A stored reply as JSON text."""
    return F.to_json(F.struct(name.alias("first_name"), gender.alias("gender"), probability.alias("probability")))


def fetch_per_key(keys: DataFrame, key_col: str, client_factory, timeout_s: float = 10.0, retries: int = 2,
                  concurrency: int = 8) -> DataFrame:
    """Call a remote service once per distinct key: ``key, status, reply, error``.

    ``client_factory()`` builds one client per task; ``client.get(key, timeout)`` returns
    ``(status, reply_text)``. Calls run on a bounded thread pool per task; failures become rows
    with ``error`` set, so one failure loses no rows. Store the result before using it twice:
    a second action or a retried task calls again.
    """
    import time
    from concurrent.futures import ThreadPoolExecutor

    import pandas as pd
    from pyspark.sql import types as T

    from veilstream.session import ship_package

    ship_package(keys.sparkSession)
    schema = T.StructType([T.StructField(key_col, T.StringType()), T.StructField("status", T.IntegerType()),
                           T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])

    def call(client, k):
        err = None
        for attempt in range(retries + 1):
            try:
                status, reply = client.get(k, timeout_s)
                return (k, int(status) if status is not None else None, reply, None)
            except Exception as e:  # recorded on the key's row
                err = f"{type(e).__name__}: {e}"
                time.sleep(min(0.1 * 2 ** attempt, 2.0))
        return (k, None, None, err)

    def run(batches):
        client = client_factory()
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                rows = list(pool.map(lambda k: call(client, k), pdf[key_col].tolist()))
                yield pd.DataFrame(rows, columns=[key_col, "status", "reply", "error"])

    distinct = keys.select(F.col(key_col).cast("string").alias(key_col)).distinct()
    return distinct.mapInPandas(run, schema)


def ask_service(names: DataFrame, client_factory, **limits) -> DataFrame:
    """Replies of the name service for ``first_name``: ``name, status, gender, probability, error``."""
    gender, probability = parse_reply(F.col("reply"))
    return (fetch_per_key(names, "first_name", client_factory, **limits)
            .select(F.col("first_name").alias("name"), "status", gender.alias("gender"), probability.alias("probability"), "error"))


def listed_replies(names: DataFrame, replies: DataFrame) -> DataFrame:
    """As ``ask_service``, from a table of the service's replies; a name without one is a failed call."""
    known = replies.select(F.col("name").alias("first_name"), "status", "gender", "probability", F.lit(None).cast("string").alias("error"))
    return names.join(known, "first_name", "left").withColumnRenamed("first_name", "name")
