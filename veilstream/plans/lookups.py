"""Jobs over the user lookup file and the user table: quality, versions, history and merges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.operators import lookup as L
from veilstream.session import run_dir
from veilstream.sources import lookup_file as LF
from veilstream.sources.tables import read_table
from veilstream.storage import VersionedTable

DEFAULT_VERSION = 6


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_snapshots")


def lookup_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file version: line counts by kind, distinct and repeated users, validity."""
    return LF.quality_report(lines(spark, data_dir))


def load_user_lookup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of every valid version, last line per user winning."""
    return LF.lookup_records(lines(spark, data_dir))


def lookup_version(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION) -> DataFrame:
    """Users of one version; fails when that version is invalid or absent."""
    report = LF.quality_report(lines(spark, data_dir)).filter(F.col("snapshot_id") == version)
    row = report.first()
    if row is None:
        raise ValueError(f"lookup version {version} does not exist")
    if not row["valid"]:
        reason = LF.rejection_reasons(spark.createDataFrame([row], report.schema)).first()["reason"]
        raise ValueError(f"lookup version {version} is invalid: {reason}")
    return LF.version_records(lines(spark, data_dir), version)


def valid_records(ln: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid versions and their records; the records are read by version id."""
    versions = LF.valid_versions(ln)
    return versions, LF.records_of_versions(ln, [sid for _, sid in L.version_steps(versions)])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users added, removed or renamed between consecutive valid versions."""
    versions, records = valid_records(lines(spark, data_dir))
    return L.snapshot_changes(records, versions)


def lookup_snapshot_diff_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users changed which name between consecutive valid versions, to size re-enrichment."""
    versions, records = valid_records(lines(spark, data_dir))
    return L.name_changes_by_field(records, versions)


def user_lookup_history_scd2(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Validity intervals of each user's names; merged into a history table."""
    versions, records = valid_records(lines(spark, data_dir))
    written = versions.select("snapshot_id", "written_ts")
    history = L.lookup_history(records.join(written, "snapshot_id"), versions)
    table = VersionedTable(spark, history_dir or f"{run_dir(spark, 'history')}/user_lookup_history")
    table.merge(history, keys=["user_id", "valid_from"])
    return table.read()


def upsert_user_profiles_from_snapshot(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the latest valid lookup version into the user table, reporting the action per user."""
    ln = lines(spark, data_dir)
    versions = LF.valid_versions(ln)
    latest = versions.orderBy(F.col("written_ts").desc(), F.col("snapshot_id").desc()).limit(1)
    source = LF.lookup_records(ln).join(latest.select("snapshot_id"), "snapshot_id")
    target = L.latest_profiles(read_table(spark, data_dir, "user_profiles"))
    merged = L.merge_profiles(target, source)
    table = VersionedTable(spark, table_dir or f"{run_dir(spark, 'profiles')}/user_profiles")
    table.replace(merged.drop("action"))
    return merged


def create_user_lookup_table(spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION,
                             schema: str | None = None, location: str | None = None) -> DataFrame:
    """Create the lookup schema and table if absent, then insert the users of one file version."""
    schema = schema or f"lookup_{uuid.uuid4().hex[:8]}"
    location = location or run_dir(spark, "catalog")
    users = lookup_version(spark, data_dir, version)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}/{schema}.db'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{schema}`.user_lookup "
              "(user_id STRING NOT NULL, first_name STRING, last_name STRING) USING parquet")
    view = f"_new_users_{uuid.uuid4().hex[:8]}"
    users.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO `{schema}`.user_lookup SELECT user_id, first_name, last_name FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(f"`{schema}`.user_lookup")


def notification_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each change notification, the lookup version it loads and whether it changed."""
    versions = LF.valid_versions(lines(spark, data_dir))
    return L.notice_loads(read_table(spark, data_dir, "file_notices"), versions)


def tick_snapshot_assignment(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """For every tick across the message time span, the version a reload at that tick reads."""
    bounds = (read_table(spark, data_dir, "messages")
              .agg(F.min(F.unix_micros("publish_ts")).alias("a"), F.max(F.unix_micros("publish_ts")).alias("b"))
              .first())
    versions = LF.valid_versions(lines(spark, data_dir))
    return L.tick_versions(spark, bounds.a, bounds.b, versions, seconds)

