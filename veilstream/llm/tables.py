"""Helpers of the corpus operators: stored intermediate tables and batch functions on columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from veilstream.session import run_dir, ship_package, spread


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that a lost executor costs no more
    than the step at hand and later steps don't repeat earlier ones."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it yields batches of ``schema``."""
    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder, on at least as many tasks as there are cores."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))
