"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (stored results, stream checkpoints, lookup snapshots)
write under the folder that the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is shared storage; a local folder is only created when the setting is absent, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on; applied at session build and on first use.
RUNTIME_SETTINGS = {
    # A key given twice in one JSON object takes its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "veilstream",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    for k, v in RUNTIME_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the library's expressions depend on to an existing session."""
    for k, v in RUNTIME_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


# Local fallback folders, one per Spark application, used only when no shared folder is named.
_LOCAL_DIRS: dict = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a fresh local one only if unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _LOCAL_DIRS.get(sc.applicationId)
    if not path:
        path = tempfile.mkdtemp(prefix="veilstream-")
        _LOCAL_DIRS[sc.applicationId] = path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job, below the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def keep_table(df, name: str):
    """Write ``df`` below the shared folder and read it back: later steps neither repeat earlier ones
    nor lose them with an executor."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas and Arrow functions).

    The package is zipped once per session into the shared folder and added with ``addPyFile``,
    as ``--py-files`` would on submit.
    """
    import zipfile

    if spark.conf.get("veilstream.shipped", None) == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = f"{run_dir(spark, 'code')}/veilstream.zip"
    local = target.replace("file:", "")
    if "://" in target and not target.startswith("file:"):
        local = os.path.join(tempfile.mkdtemp(prefix="veilstream-code-"), "veilstream.zip")
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    z.write(full, os.path.join("veilstream", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(local)
    spark.conf.set("veilstream.shipped", "true")


def spread(df, min_partitions: int | None = None):
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the cluster's cores)
    before CPU-heavy per-row work, when its input has fewer partitions than that. A large table
    already has many splits and is left as it is."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
