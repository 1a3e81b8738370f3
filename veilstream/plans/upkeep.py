"""Upkeep of stored tables after the lookup file has changed: corrections and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.functions import json as J
from veilstream.operators import enrich as E
from veilstream.operators import lookup as L
from veilstream.operators import validate as V
from veilstream.plans.enrichment import FILE_COLUMNS, file_rows
from veilstream.plans.lookups import lines
from veilstream.session import run_dir
from veilstream.sources import lookup_file as LF
from veilstream.sources.tables import USER_SUBSCRIPTION, read_table
from veilstream.storage import TableSet

PARTS = 64  # of the stored enriched table, by user
CORRECTIONS = "msg_id bigint, user_id string, change string, old_user_name string, new_user_name string"


def correct_enriched(tables: TableSet, ln: DataFrame, new: int) -> DataFrame:
    """Bring the stored table ``enriched`` to lookup version ``new``; returns the corrected messages.

    Only users that differ between the version noted with the table and the new one are looked at,
    and only the parts of the table that hold them are written again.
    """
    spark, old = tables.spark, int(tables.note("enriched"))
    nothing = spark.createDataFrame([], CORRECTIONS)
    if old == new:
        return nothing
    side = lambda version, name: LF.version_records(ln, version).select("user_id", F.struct("first_name", "last_name").alias(name))
    changed = side(old, "_old").join(side(new, "_new"), "user_id", "full_outer").filter("not (_old <=> _new)")
    changed = changed.select("user_id", "_new", F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
                             .otherwise("changed").alias("change"))
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS))
    stored = tables.read("enriched")
    found = stored.select("user_id").join(changed, "user_id", "left_semi").select(part.alias("part")).distinct()
    parts = [r["part"] for r in found.collect()]  # PARTS values at most
    if not parts:
        tables.commit({"enriched": (stored.limit(0), part, [])}, {"enriched": str(new)})
        return nothing
    rows = tables.read("enriched", parts).join(changed, "user_id", "left")
    hit, fresh = F.col("change").isNotNull(), F.col("_new")
    now = {"matched": fresh.isNotNull(), "first_name": fresh["first_name"], "last_name": fresh["last_name"],
           "user_name": E.user_name(fresh["first_name"], fresh["last_name"], fresh.isNotNull())}
    corrected = rows.select(*[F.when(hit, now[c]).otherwise(F.col(c)).alias(c) if c in now else c for c in FILE_COLUMNS])
    record = rows.filter(hit).select("msg_id", "user_id", "change", F.col("user_name").alias("old_user_name"), now["user_name"].alias("new_user_name"))
    tables.commit({"enriched": (corrected, part, parts), "corrections": (record, None, None)}, {"enriched": str(new)})
    return tables.read("corrections")


def reenrich_after_lookup_change(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Batch job: correct a stored enriched table for the users that the latest lookup version changed.

    ``table_dir`` holds the stored table; when there is none yet, it is made with the version before.
    """
    ln = lines(spark, data_dir)
    versions = [version for _, version in L.version_steps(LF.valid_versions(ln))]
    if len(versions) < 2:
        return spark.createDataFrame([], CORRECTIONS)
    tables = TableSet(spark, table_dir or run_dir(spark, "enriched-table"))
    if tables.note("enriched") is None:
        rows = file_rows(read_table(spark, data_dir, "messages"), LF.version_records(ln, versions[-2]))
        tables.commit({"enriched": (rows, F.pmod(F.xxhash64("user_id"), F.lit(PARTS)), None)}, {"enriched": str(versions[-2])})
    return correct_enriched(tables, ln, versions[-1])


def purge_users(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """``messages``, ``user_profiles`` and ``user_snapshots`` without the users who have left the lookup
    file, and how many rows each of these users had in them."""
    ln = tables["user_snapshots"]
    steps = L.version_steps(LF.valid_versions(ln))
    known = LF.records_of_versions(ln, [version for _, version in steps])
    latest = steps[-1][1] if steps else None
    gone = known.groupBy("user_id").agg(F.max(F.col("snapshot_id") == latest).alias("here")).filter("not here").select("user_id")

    payload = V.tag_messages(tables["messages"])
    line = ln.withColumn("_parsed", J.parse(F.col("line")))
    owned = {
        "message_rows": (payload.withColumn("_user", F.when((F.col("subscription") == USER_SUBSCRIPTION) & (F.col("status") == "ok"), F.col("key_value"))),
                         "messages"),
        "profile_rows": (tables["user_profiles"].withColumn("_user", F.col("user_id")), "user_profiles"),
        "lookup_lines": (line.withColumn("_user", F.when(J.is_object(F.col("line"), F.col("_parsed")),
                                                         J.source_text(F.col("line"), F.col("_parsed"), "user_id"))), "user_snapshots"),
    }
    kept, record = {}, gone
    for count, (rows, table) in owned.items():
        kept[table] = rows.join(gone.withColumnRenamed("user_id", "_user"), "_user", "left_anti").select(tables[table].columns)
        # Counted by user before the join, which then sees each user once.
        record = record.join(rows.groupBy(F.col("_user").alias("user_id")).agg(F.count(F.lit(1)).alias(count)), "user_id", "left")
    return kept, record.fillna(0, list(owned)).select("user_id", *owned)


def purge_departed_users(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Batch job: delete all data of users who have left the lookup file, and keep a deletion record.

    The purged tables and the record go to ``table_dir`` in one step; the tables of ``data_dir`` stay as
    they are. A folder that already holds purged tables is purged again.
    """
    store = TableSet(spark, table_dir or run_dir(spark, "purged"))
    names = ["messages", "user_profiles", "user_snapshots"]
    again = store.note("messages") is not None
    kept, record = purge_users({name: store.read(name) if again else read_table(spark, data_dir, name) for name in names})
    run = max(store.parts("deletions"), default=-1) + 1  # records of earlier runs stay
    store.commit({**{name: (rows, None, None) for name, rows in kept.items()}, "deletions": (record, F.lit(run), [run])},
                 {name: "purged" for name in names})
    return store.read("deletions", [run])
