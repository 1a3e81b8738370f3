"""Exactly-once tables for ``foreachBatch`` jobs.

Structured Streaming replays a micro-batch after a failure with the same batch id, so each batch
writes into its own ``batch_id=<n>`` partition with dynamic partition overwrite: a replay replaces
what the failed attempt wrote and never adds to it. Rows a later batch repeats (a broker
redelivery) are removed by an anti-join against the keys of earlier batches, restricted to the
publish dates the new batch touches, so each batch reads only the partitions it can collide with.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.functions.time import utc_date


class BatchTables:
    """A folder of tables written by micro-batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas: dict = {}  # of the tables written by this process

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: tuple = ()) -> None:
        """Write one batch's rows; a replay of the same batch id replaces them.

        Partitioned writes are rebalanced on the partition columns: adaptive execution merges small
        partitions into few files per value and splits a value that holds most rows, so one busy
        date never lands on one task.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        self.schemas[name] = df.schema
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch_id").parquet(self.path(name)))

    def add(self, name: str, df: DataFrame) -> None:
        """Append rows that stay even if the batch at hand is replayed."""
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, keep_batch: bool = False) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df if keep_batch else df.drop("batch_id")

    def read_any(self, name: str) -> DataFrame | None:
        """The table with ``batch_id``, or None when no batch has written rows to it."""
        try:
            return self.read(name, keep_batch=True)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def read_before(self, name: str, batch_id: int) -> DataFrame | None:
        """What batches before ``batch_id`` wrote, so that a replayed batch doesn't see its own rows."""
        rows = self.read_any(name)
        return None if rows is None else rows.filter(F.col("batch_id") < int(batch_id)).drop("batch_id")

    def earlier_keys(self, name: str, batch_id: int, key: str, dates: list | None = None) -> DataFrame | None:
        """Keys written by batches before ``batch_id`` (only the given publish dates, if any).

        With dates, only those dates' folders are listed and read, so the cost follows the dates
        a batch touches, not the age of the table.
        """
        if not self._exists(name):
            return None
        if dates is None:
            df = self.spark.read.parquet(self.path(name))
        else:
            folders = [f"publish_date={d.isoformat()}" for d in dates]
            paths = [f"{self.path(name)}/{f}" for f in folders if self._exists(f"{name}/{f}")]
            if not paths:
                return None
            df = self.spark.read.option("basePath", self.path(name)).parquet(*paths)
        return df.filter(F.col("batch_id") < int(batch_id)).select(key)


def new_rows(tables: BatchTables, seen_table: str, rows: DataFrame, batch_id: int, key: str = "msg_id",
             ts_col: str = "publish_ts") -> DataFrame:
    """Drop rows whose key an earlier batch already recorded in ``seen_table``."""
    if not tables._exists(seen_table):
        return rows
    dates = [r[0] for r in rows.select(utc_date(ts_col)).distinct().collect()]
    seen = tables.earlier_keys(seen_table, batch_id, key, dates)
    return rows if seen is None else rows.join(seen, key, "left_anti")


def record_seen(tables: BatchTables, seen_table: str, rows: DataFrame, batch_id: int, key: str = "msg_id",
                ts_col: str = "publish_ts") -> None:
    tables.write(seen_table, rows.select(key, utc_date(ts_col).alias("publish_date")), batch_id, ("publish_date",))
