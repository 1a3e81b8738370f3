"""Approximate analytics over accepted messages, and the gender model for unanswered names."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.operators import gender as G
from veilstream.operators import sketches as S
from veilstream.plans.enrichment import name_rows
from veilstream.plans.messages import valid_user_keys
from veilstream.session import run_dir
from veilstream.sources.tables import read_table


def daily_user_sketches(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-day message counts and distinct-user sketches, stored as combinable partial results."""
    sketches = S.daily_user_sketches(valid_user_keys(spark, data_dir))
    output = output or f"{run_dir(spark, 'sketches')}/daily_users"
    sketches.write.parquet(output)
    return spark.read.parquet(output)


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per UTC day, from stored per-day sketches."""
    return S.estimate_days(daily_user_sketches(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of accepted user messages, found with bounded memory."""
    return S.heavy_hitters(valid_user_keys(spark, data_dir), "user_id", share)


def infer_gender_for_unanswered_names(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict gender for first names the service could not answer, from names it did answer.

    The fitted model and its held-out accuracy are stored under ``output``.
    """
    replies = read_table(spark, data_dir, "name_service")
    labelled = replies.filter((F.col("status") == 200) & F.col("gender").isin("male", "female")).select("name", "gender")
    output = output or run_dir(spark, "gender-model")
    model, accuracy, _ = G.train(labelled, f"{output}/model")
    spark.createDataFrame([(json.dumps({"held_out_accuracy": accuracy}),)], "value string").coalesce(1) \
        .write.text(f"{output}/metrics")
    answered = labelled.select(F.col("name").alias("first_name"))
    names = name_rows(read_table(spark, data_dir, "messages")).select("first_name").distinct()
    targets = names.join(answered, "first_name", "left_anti")
    return G.predict(model, targets)


def gender_model_accuracy(spark: SparkSession, data_dir: str) -> float:
    replies = read_table(spark, data_dir, "name_service")
    labelled = replies.filter((F.col("status") == 200) & F.col("gender").isin("male", "female")).select("name", "gender")
    return G.train(labelled, f"{run_dir(spark, 'gender-model')}/model")[1]
