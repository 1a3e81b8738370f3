"""Query results stored once in a total order, read back in stable pages.

Ordinals are assigned without a single-partition window: the result is range-partitioned and
sorted, each row gets its partition id and position inside the partition, that layout is pinned
by writing it, per-partition counts (one row per partition) give offsets, and the stored table
holds ``ordinal = offset + position``. The final table is range-partitioned by ordinal, so Parquet
statistics let a page read skip every file but the one or two holding its rows.
"""

from __future__ import annotations

import base64
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilstream.session import default_parallelism


def add_ordinals(df: DataFrame, order: list[Column], work_dir: str, partitions: int | None = None) -> DataFrame:
    """Return ``df`` with ``ordinal`` 1..n in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    partitions = partitions or default_parallelism(spark)
    pinned_path = f"{work_dir}/_positions"
    (df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
     .withColumn("_pid", F.spark_partition_id())
     .withColumn("_pos", F.monotonically_increasing_id())
     .write.parquet(pinned_path))
    pinned = spark.read.parquet(pinned_path)
    # One row per partition: the smallest position and the row count give each partition's offset.
    counts = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (pinned.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
            .withColumn("ordinal", F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1)
            .drop("_pid", "_pos", "_offset", "_first"))


class ResultStore:
    """Stored query results under one folder, addressed by result id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, result_id: str) -> str:
        return f"{self.root}/{result_id}"

    def materialize(self, df: DataFrame, order: list[Column], partitions: int | None = None) -> str:
        """Run the query once, store it with ordinals in ``order`` and return the result id."""
        result_id = uuid.uuid4().hex
        base = self.path(result_id)
        with_ord = add_ordinals(df, order, f"{base}/_work", partitions)
        cols = ["ordinal"] + [c for c in with_ord.columns if c != "ordinal"]
        (with_ord.select(*cols).repartitionByRange(partitions or default_parallelism(self.spark), "ordinal")
         .sortWithinPartitions("ordinal").write.parquet(f"{base}/rows"))
        n = self.spark.read.parquet(f"{base}/rows").count()
        self.spark.createDataFrame([(result_id, n)], "result_id string, rows long").coalesce(1) \
            .write.json(f"{base}/_meta")
        return result_id

    def state(self, result_id: str) -> str:
        """``done`` once the result and its row count are written, ``running`` before."""
        try:
            self.spark.read.json(f"{self.path(result_id)}/_meta").first()
            return "done"
        except Exception:
            return "running"

    def rows(self, result_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(result_id)}/rows")

    def size(self, result_id: str) -> int:
        return int(self.spark.read.json(f"{self.path(result_id)}/_meta").first()["rows"])


def encode_token(result_id: str, next_ordinal: int) -> str:
    return base64.urlsafe_b64encode(json.dumps({"r": result_id, "o": next_ordinal}).encode()).decode()


def decode_token(token: str) -> tuple[str, int]:
    d = json.loads(base64.urlsafe_b64decode(token.encode()).decode())
    return d["r"], int(d["o"])


def read_page(store: ResultStore, result_id: str, page_size: int = 10, token: str | None = None
              ) -> tuple[DataFrame, str | None]:
    """One page of a stored result and the token of the next page (None on the last page).

    A token carries its result id and next ordinal; a token of another result is rejected.
    """
    start = 1
    if token is not None:
        rid, start = decode_token(token)
        if rid != result_id:
            raise ValueError("page token belongs to another stored result")
    end = start + page_size - 1
    page = store.rows(result_id).filter((F.col("ordinal") >= start) & (F.col("ordinal") <= end)).orderBy("ordinal")
    more = end < store.size(result_id)
    return page, (encode_token(result_id, end + 1) if more else None)


def export_pages(store: ResultStore, result_id: str, out_dir: str, page_size: int = 1000) -> DataFrame:
    """Write every stored row once, one folder per page of ``page_size`` rows; return the pages.

    The walk is one job: the page of a row is ``floor((ordinal - 1) / page_size) + 1``, so the
    last page holds the remainder and an empty result writes no page.
    """
    rows = store.rows(result_id)
    paged = rows.withColumn("page", (F.floor((F.col("ordinal") - 1) / page_size) + 1).cast("bigint"))
    paged.repartition("page").write.partitionBy("page").parquet(out_dir)
    return store.spark.read.parquet(out_dir)
