"""Name totals: an aggregate stored once with ordinals, read in pages, exported, ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilstream.operators import paging as PG
from veilstream.session import run_dir
from veilstream.sources.tables import read_table

# Total order of the stored result: most people first, ties by name in code-point order.
def name_total_order() -> list:
    return [F.col("total_people").desc(), F.col("name").asc()]


def name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, total_people``: the sum of ``number`` per exact name."""
    return (read_table(spark, data_dir, "name_counts").groupBy("name")
            .agg(F.sum("number").cast("bigint").alias("total_people")))


def store_name_totals(spark: SparkSession, data_dir: str, store_root: str | None = None) -> tuple[PG.ResultStore, str]:
    store = PG.ResultStore(spark, store_root or run_dir(spark, "results"))
    return store, store.materialize(name_totals(spark, data_dir), name_total_order())


def materialize_name_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the name totals once with ordinals; the stored rows (``ordinal, name, total_people``)."""
    store, rid = store_name_totals(spark, data_dir)
    return store.rows(rid).select("ordinal", "name", "total_people")


def read_name_total_page(spark: SparkSession, data_dir: str, page_size: int = 10, page_number: int = 3) -> DataFrame:
    """Follow page tokens from the first page to page ``page_number``; return it with ``has_next``."""
    store, rid = store_name_totals(spark, data_dir)
    token = None
    page = None
    for _ in range(page_number):
        page, token = PG.read_page(store, rid, page_size, token)
        if token is None:
            break
    return page.select("ordinal", "name", "total_people", F.lit(token is not None).alias("has_next"))


def export_name_total_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Every stored row once, written one folder per page of ``page_size`` rows."""
    store, rid = store_name_totals(spark, data_dir)
    out = f"{run_dir(spark, 'pages')}/name_totals"
    pages = PG.export_pages(store, rid, out, page_size)
    return pages.select(F.col("page").cast("bigint").alias("page"), "ordinal", "name", "total_people")


def top_k_name_totals(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the highest totals, ranked 1..k.

    ``orderBy(..).limit(k)`` plans as a per-partition top-k and a merge of k rows per partition,
    so the ranking window only ever sees k rows.
    """
    top = name_totals(spark, data_dir).orderBy(*name_total_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*name_total_order())).cast("bigint").alias("rank"),
                      "name", "total_people")
