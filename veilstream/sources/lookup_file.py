"""The newline-delimited JSON user lookup file, in all its versions.

Input rows are the lines of the file: ``snapshot_id`` (file version), ``written_ts``, ``line_no`` and
the raw ``line``. A version is usable only when every non-blank line is one JSON object with a
non-null ``user_id``; otherwise it is rejected as a whole. Within a version the last line per user
wins. The per-line work is map-side; the only shuffles are on ``(snapshot_id, user_id)`` and the
tiny per-version summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.functions import json as J
from veilstream.session import apply_settings


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``blank``, ``bad_json``, ``missing_key`` flags and the record fields of good lines."""
    apply_settings(lines.sparkSession)
    parsed = J.parse(F.col("line"))
    blank = F.coalesce(F.regexp(F.col("line"), F.lit(r"^\s*$")), F.lit(True))
    df = lines.select("snapshot_id", "written_ts", "line_no", "line", blank.alias("blank"),
                      parsed.alias("parsed"))
    is_obj = J.is_object(F.col("line"), F.col("parsed"))
    uid = J.source_text(F.col("line"), F.col("parsed"), "user_id")
    return df.select(
        "snapshot_id", "written_ts", "line_no", "blank",
        (~F.col("blank") & ~is_obj).alias("bad_json"),
        (~F.col("blank") & is_obj & uid.isNull()).alias("missing_key"),
        F.when(~F.col("blank") & is_obj, uid).alias("user_id"),
        J.source_text(F.col("line"), F.col("parsed"), "first_name").alias("first_name"),
        J.source_text(F.col("line"), F.col("parsed"), "last_name").alias("last_name"),
    )


def _last_per_user(classified: DataFrame) -> DataFrame:
    """Per (version, user): number of lines and the names of the line with the greatest line_no."""
    good = classified.filter(F.col("user_id").isNotNull())
    return (good.groupBy("snapshot_id", "user_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.max_by(F.struct("first_name", "last_name"), F.col("line_no")).alias("names")))


def quality_report(lines: DataFrame) -> DataFrame:
    """One row per version: line counts by kind, distinct and repeated users, and validity."""
    classified = classify_lines(lines)
    per_version = (classified.groupBy("snapshot_id")
                   .agg(F.min("written_ts").alias("written_ts"),
                        F.count(F.lit(1)).alias("lines"),
                        F.count_if("blank").alias("blank"),
                        F.count_if("bad_json").alias("bad_json"),
                        F.count_if("missing_key").alias("missing_key")))
    users = (_last_per_user(classified).groupBy("snapshot_id")
             .agg(F.count(F.lit(1)).alias("users"),
                  F.count_if(F.col("n_lines") > 1).alias("repeated")))
    return (per_version.join(users, "snapshot_id", "left")
            .select("snapshot_id", "written_ts", "lines", "blank", "bad_json", "missing_key",
                    F.coalesce("users", F.lit(0)).alias("users"),
                    F.coalesce("repeated", F.lit(0)).alias("repeated"),
                    ((F.col("bad_json") == 0) & (F.col("missing_key") == 0)).alias("valid")))


def rejection_reasons(report: DataFrame) -> DataFrame:
    """Invalid versions with a readable reason."""
    return (report.filter(~F.col("valid"))
            .select("snapshot_id", "written_ts",
                    F.concat_ws("; ",
                                F.when(F.col("bad_json") > 0, F.format_string("%d unparsable lines", "bad_json")),
                                F.when(F.col("missing_key") > 0, F.format_string("%d lines without user_id", "missing_key")),
                                ).alias("reason")))


def valid_versions(lines: DataFrame) -> DataFrame:
    """``snapshot_id, written_ts`` of the usable versions (a handful of rows)."""
    return quality_report(lines).filter("valid").select("snapshot_id", "written_ts")


def version_records(lines: DataFrame, snapshot_id: int) -> DataFrame:
    """``user_id, first_name, last_name`` of one version already known to be valid; the version
    filter reaches the scan, so only that version's lines are read."""
    one = classify_lines(lines.filter(F.col("snapshot_id") == snapshot_id))
    return (_last_per_user(one)
            .select("user_id", F.col("names.first_name").alias("first_name"), F.col("names.last_name").alias("last_name")))


def records_of_versions(lines: DataFrame, snapshot_ids: list) -> DataFrame:
    """``snapshot_id, user_id, first_name, last_name`` of versions already known to be valid; only
    their lines are read (the filter reaches the scan)."""
    some = classify_lines(lines.filter(F.col("snapshot_id").isin(list(snapshot_ids))))
    return (_last_per_user(some)
            .select("snapshot_id", "user_id", F.col("names.first_name").alias("first_name"),
                    F.col("names.last_name").alias("last_name")))


def lookup_records(lines: DataFrame) -> DataFrame:
    """``snapshot_id, user_id, first_name, last_name, written_ts`` of all valid versions."""
    classified = classify_lines(lines)
    report = quality_report(lines)
    valid = report.filter("valid").select("snapshot_id", "written_ts")
    return (_last_per_user(classified)
            .join(valid, "snapshot_id")
            .select("snapshot_id", "user_id", F.col("names.first_name").alias("first_name"),
                    F.col("names.last_name").alias("last_name"), "written_ts"))


def read_lookup_file(spark, path: str, snapshot_id: int, written_ts=None) -> DataFrame:
    """Lines of a newline-delimited JSON lookup file as ``snapshot_id, written_ts, line_no, line``.

    Each file is read whole (``wholetext``) and split into lines, so line numbers follow the file
    even when Spark would split it; use it for lookup files, which are bounded in size. A file
    that does not end in a newline still yields its last line; a final newline adds no line.
    """
    raw = spark.read.text(path, wholetext=True)
    ts = F.lit(written_ts).cast("timestamp") if written_ts is not None else F.current_timestamp()
    lines = raw.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"))
    return lines.select(F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), ts.alias("written_ts"),
                        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
