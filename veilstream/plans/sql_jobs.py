"""SQL jobs: a table-to-table transform with the format-preserving ``encrypt`` function, and
stored SQL texts run over registered tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from veilstream.functions import ff3
from veilstream.plans.privacy import SAMPLE_FPE_KEY, SAMPLE_FPE_TWEAK
from veilstream.session import run_dir
from veilstream.sources.tables import append_table, scan_table, table_path

STORED_SQL_DIR = os.path.join(os.path.dirname(__file__), "stored_sql")

# The sample transform: encrypted first name, a dash, and the last name.
SAMPLE_TRANSFORM = "SELECT CONCAT(encrypt(first_name),' - ', last_name) AS name FROM source"


def sql_transform_job(spark: SparkSession, src: str, dst: str, query: str, key: ff3.FpeKey,
                      src_format: str = "parquet", dst_format: str = "parquet") -> DataFrame:
    """Expose ``src`` as view ``source``, register ``encrypt`` for SQL, run ``query`` and append
    its result to ``dst`` (created if absent; a second run appends again)."""
    ff3.register_sql_function(spark, key, "encrypt", pad_to=6)
    scan_table(spark, src, src_format, "source")
    result = spark.sql(query)
    append_table(result, dst, dst_format)
    return result


def sql_transform_encrypt_job(spark: SparkSession, data_dir: str, destination: str | None = None,
                              query: str = SAMPLE_TRANSFORM) -> DataFrame:
    """The sample transform over the holder table; returns the destination after one run."""
    key = ff3.FpeKey(spark, SAMPLE_FPE_KEY, SAMPLE_FPE_TWEAK, ff3.NAME_ALPHABET)
    destination = destination or f"{run_dir(spark, 'transform')}/names"
    sql_transform_job(spark, table_path(data_dir, "account_holders"), destination, query, key)
    return spark.read.parquet(destination)


def register_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every ``<name>.parquet`` of a data folder as temporary view ``<name>``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for st in fs.listStatus(root):
        n = st.getPath().getName()
        if n.endswith(".parquet"):
            name = n[: -len(".parquet")]
            spark.read.parquet(st.getPath().toString()).createOrReplaceTempView(name)
            names.append(name)
    return sorted(names)


def load_sql(spark: SparkSession, sql_dir: str, name: str) -> str:
    """The stored SQL text ``<sql_dir>/<name>.sql``. Bundled texts lie beside this module, where
    executors may not see them; others are read through Spark, from any file system."""
    if sql_dir == STORED_SQL_DIR:
        with open(os.path.join(sql_dir, f"{name}.sql"), encoding="utf-8") as text:
            return text.read()
    return spark.read.text(f"{sql_dir.rstrip('/')}/{name}.sql", wholetext=True).first()[0]


def run_stored_sql(spark: SparkSession, data_dir: str, name: str = "name_totals",
                   sql_dir: str = STORED_SQL_DIR) -> DataFrame:
    """Load the stored SQL text ``name`` and run it over the tables of ``data_dir``."""
    register_tables(spark, data_dir)
    return spark.sql(load_sql(spark, sql_dir, name))
