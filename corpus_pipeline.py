"""A training corpus from raw documents: filter, clean, deduplicate, mix and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the same
columns; the last one adds token ids. ``run`` stores every stage's result before the next reads it.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.llm.byte_bpe import encode_texts
from veilstream.llm.key_filter import key_filter, may_hold
from veilstream.llm.line_templates import drop_recurring_lines
from veilstream.llm.mixing import mix_sources
from veilstream.llm.near_duplicates import near_duplicate_groups
from veilstream.llm.quality import judge_documents
from veilstream.llm.tables import documents, store
from veilstream.session import ship_package


def drop_ids(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``doc_id``, which may be null, is never ``kept`` in ``verdicts``.

    A bitmap of the dropped ids tells most other documents apart at once, so that only texts which are
    dropped, and few more, are shuffled for the join.
    """
    dropped = store(verdicts.groupBy(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("_dropped"))
                    .agg(F.max("kept").alias("kept")).filter("kept is not true").select("_dropped"), "dropped-ids")
    found = key_filter(dropped.select(F.xxhash64("_dropped").alias("hash")), "hash")
    ship_package(docs.sparkSession)

    @F.pandas_udf("boolean")
    def may_be_dropped(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(found.value, hashes.to_numpy()))

    unsure = may_be_dropped(F.xxhash64("doc_id"))
    return docs.filter(~unsure).unionByName(
        docs.filter(unsure).join(dropped, F.col("doc_id").eqNullSafe(F.col("_dropped")), "left_anti"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return drop_ids(docs, judge_documents(docs, labels.filter("quality = 1 and toxic = 0")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take recurring lines out of the texts; documents of nothing else go."""
    cleaned = drop_recurring_lines(docs).filter("lines_dropped = 0 or trim(text) <> ''")
    changed = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return drop_ids(docs, groups.select("doc_id", F.expr("component_id is null or component_id = doc_id").alias("kept")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order in which sources keep their target weights throughout."""
    places = mix_sources(docs).groupBy(F.col("doc_id").alias("_placed")).agg(F.min("position").alias("_position"))
    return (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_placed"))).repartitionByRange("_position")
            .sortWithinPartitions("_position").select(docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text. The ranks lie in the folder that TOKENIZER_DIR names."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_by_weight),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), "corpus")
    return docs
