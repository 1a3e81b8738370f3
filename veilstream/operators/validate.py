"""Message validation: one row per message id, tagged ok or err in one pass.

A redelivered message repeats its id, publish time and payload, so validation first keeps one
delivery per id (the earliest). The partial aggregation runs map-side, so a redelivery storm costs
little shuffle. The payload is decoded once into a VARIANT; every later field read uses that value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilstream.functions import json as J
from veilstream.sources.tables import NAME_SUBSCRIPTION, USER_SUBSCRIPTION
from veilstream.session import apply_settings

# Required key per subscription.
REQUIRED_KEYS = {USER_SUBSCRIPTION: "user_id", NAME_SUBSCRIPTION: "first_name"}

MALFORMED = "malformed json"
MISSING_KEY = "missing key"
UNKNOWN_SUBSCRIPTION = "unknown subscription"


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per msg_id with the values of its earliest delivery and the delivery count."""
    cols = [c for c in messages.columns if c not in ("msg_id", "received_ts")]
    earliest = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("received_ts"))
    return (messages.groupBy("msg_id")
            .agg(F.min("received_ts").alias("received_ts"), earliest.alias("_m"),
                 F.count(F.lit(1)).alias("deliveries"))
            .select("msg_id", *[F.col(f"_m.{c}").alias(c) for c in cols], "received_ts", "deliveries"))


def tag_messages(messages: DataFrame, keys: dict | None = None) -> DataFrame:
    """Add ``parsed`` (VARIANT), ``status``, ``reason`` and ``key_value`` to deduplicated messages.

    ``malformed json``: the payload is not exactly one JSON object. ``missing key``: the object
    lacks the subscription's key or holds JSON null. ``key_value`` is the key as text for ok rows.
    """
    apply_settings(messages.sparkSession)
    keys = keys or REQUIRED_KEYS
    parsed = J.parse(F.col("payload"))
    df = messages.withColumn("parsed", parsed)
    is_obj = J.is_object(F.col("payload"), F.col("parsed"))
    key_value = None
    for sub, key in keys.items():
        v = J.source_text(F.col("payload"), F.col("parsed"), key)
        key_value = F.when(F.col("subscription") == sub, v) if key_value is None else key_value.when(F.col("subscription") == sub, v)
    df = df.withColumn("_key", key_value)
    known = F.col("subscription").isin(list(keys))
    reason = (F.when(~known, F.lit(UNKNOWN_SUBSCRIPTION))
              .when(~is_obj, F.lit(MALFORMED))
              .when(F.col("_key").isNull(), F.lit(MISSING_KEY)))
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("err")))
            .withColumn("key_value", F.when(F.col("reason").isNull(), F.col("_key")))
            .drop("_key"))


def tag_then_dedupe(messages: DataFrame, columns: list[str], keys: dict | None = None) -> DataFrame:
    """Tag every delivery map-side, then keep the earliest delivery's ``columns`` per msg_id.

    Tagging depends only on the delivery itself, so the result equals tagging the earliest
    delivery, but only the narrow tagged columns cross the shuffle, never the payloads.
    """
    tagged = tag_messages(messages, keys).select("msg_id", "received_ts", *columns)
    return first_deliveries(tagged).drop("deliveries")


def validate(messages: DataFrame, keys: dict | None = None) -> DataFrame:
    """``msg_id, subscription, status, reason, key_value``: one row per msg_id."""
    return tag_then_dedupe(messages, ["subscription", "status", "reason", "key_value"], keys).select(
        "msg_id", "subscription", "status", "reason", "key_value")


def valid_messages(messages: DataFrame, subscription: str) -> DataFrame:
    """Ok rows of one subscription, with publish time, payload, parsed payload and key.

    The earliest delivery of an id decides its subscription, so ids are deduplicated over all
    subscriptions before the filter.
    """
    firsts = first_deliveries(messages).filter(F.col("subscription") == subscription)
    return tag_messages(firsts).filter(F.col("status") == "ok")


def split_ok_err(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two outputs of one tagged DataFrame: accepted rows and dead letters."""
    return tagged.filter(F.col("status") == "ok"), tagged.filter(F.col("status") == "err")


def dead_letter_line(reason: Column, payload: Column) -> Column:
    """``error '<reason>' for <payload>`` with the raw payload unchanged."""
    return F.concat(F.lit("error '"), reason, F.lit("' for "), F.coalesce(payload, F.lit("")))


def dead_letters(tagged: DataFrame) -> DataFrame:
    """``msg_id, subscription, reason, line`` for every rejected message."""
    return (tagged.filter(F.col("status") == "err")
            .select("msg_id", "subscription", "reason",
                    dead_letter_line(F.col("reason"), F.col("payload")).alias("line")))


def user_event_fields(tagged: DataFrame) -> DataFrame:
    """Typed columns of user event payloads, keeping the raw payload beside them."""
    p = F.col("parsed")
    return tagged.select(
        "msg_id",
        J.source_text(F.col("payload"), p, "user_id").alias("user_id"),
        J.field_string(p, "event").alias("event"),
        J.field_number(p, "amount").alias("amount"),
        J.nested_string(p, "props", "campaign").alias("campaign"),
        J.nested_string(p, "props", "device").alias("device"),
        J.field_present(p, "user_name").alias("has_user_name"),
        "payload",
    )


def parse_user_events(messages: DataFrame) -> DataFrame:
    """User event messages that are one JSON object, as typed columns."""
    tagged = tag_messages(first_deliveries(messages).filter(F.col("subscription") == USER_SUBSCRIPTION))
    return user_event_fields(tagged.filter(F.col("reason").isNull() | (F.col("reason") != MALFORMED)))


def user_keys(messages: DataFrame) -> DataFrame:
    """Accepted user event messages without their payload: ``msg_id, publish_ts, received_ts,
    user_id, event``, one per msg_id (earliest delivery). Tags are computed per delivery before
    the shuffle, so reports that need no payload never move one."""
    tagged = tag_messages(messages).select(
        "msg_id", "received_ts", "publish_ts", "subscription", "status",
        F.col("key_value").alias("user_id"), J.field_text(F.col("parsed"), "event").alias("event"))
    firsts = first_deliveries(tagged).drop("deliveries")
    return (firsts.filter((F.col("subscription") == USER_SUBSCRIPTION) & (F.col("status") == "ok"))
            .select("msg_id", "publish_ts", "received_ts", "user_id", "event"))


def dead_letters_narrow(messages: DataFrame) -> DataFrame:
    """Dead letters whose payload crosses the shuffle only for rejected deliveries."""
    tagged = tag_messages(messages).select(
        "msg_id", "received_ts", "subscription", "status", "reason",
        F.when(F.col("status") == "err", F.col("payload")).alias("payload"))
    return dead_letters(first_deliveries(tagged))
