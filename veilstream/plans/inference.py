"""Prompt building, batch summarisation and model-call log statistics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilstream.functions.text import render_prompt
from veilstream.operators import inference as I
from veilstream.session import keep_table, run_dir
from veilstream.sources.tables import read_table


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summarisation prompt of every question."""
    return questions(spark, data_dir).select("question_id", render_prompt(F.col("body")).alias("prompt"))


def take_any_rows(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Any ``n`` question bodies, for a small inference trial (the limit is the feature)."""
    return questions(spark, data_dir).select("question_id", "body").limit(n)


def distinct_prompts_for_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct prompt, with its question count and first question id."""
    p = render_prompts(spark, data_dir).filter(F.col("prompt").isNotNull())
    return p.groupBy("prompt").agg(F.count(F.lit(1)).alias("questions"), F.min("question_id").alias("first_question_id"))


def batch_summarize_questions(spark: SparkSession, data_dir: str, client_factory=I.ExtractiveSummarizer,
                              settings: I.ModelSettings = I.ModelSettings(), output: str | None = None) -> DataFrame:
    """Summarise every question body with bounded concurrency; replies are stored once, then read.

    Repeated prompts are sent once: calls run on the distinct prompts and replies are joined back
    to every question.
    """
    prompts = render_prompts(spark, data_dir)
    distinct = prompts.filter(F.col("prompt").isNotNull()).select("prompt").distinct()
    calls = I.batch_infer(distinct.repartition(max(1, spark.sparkContext.defaultParallelism)), "prompt",
                          client_factory, settings)
    output = output or run_dir(spark, "summaries")
    calls.write.parquet(f"{output}/replies")
    replies = spark.read.parquet(f"{output}/replies")
    out = prompts.join(replies, "prompt", "left")
    return out.select("question_id", "prompt", "response",
                      F.coalesce("status", F.lit("skipped")).alias("status"), "started_at", "ended_at")


def resume_batch_summaries(spark: SparkSession, data_dir: str, client_factory=I.ExtractiveSummarizer,
                           settings: I.ModelSettings = I.ModelSettings(), output: str | None = None, steps: int = 8) -> DataFrame:
    """Finish an interrupted summarisation run: ask the model only for prompts that no call has answered.

    The call log ``model_calls`` tells which prompts are answered. New calls are appended to
    ``output``, a part of the prompts at a time. Started again with the same folder, a stopped job keeps
    what these calls have answered and asks only for the rest.
    """
    output = output or run_dir(spark, "resumed-summaries")
    prompts = keep_table(render_prompts(spark, data_dir).withColumn("prompt_id", F.sha2("prompt", 256)), "prompts")
    answered = (prompts.join(model_calls(spark, data_dir).filter("status = 'ok'").select("question_id"), "question_id", "left_semi")
                .select("prompt_id").distinct())
    open_prompts = (prompts.filter("prompt is not null").join(answered, "prompt_id", "left_anti")
                    .groupBy("prompt_id").agg(F.min("question_id").alias("question_id")))
    log = CallLog(spark, f"{output}/calls", uuid.uuid4().hex)
    tasks = 4 * spark.sparkContext.defaultParallelism
    for step in range(steps):
        todo = open_prompts.filter(F.pmod(F.xxhash64("prompt_id"), F.lit(steps)) == step).join(log.answered(), "prompt_id", "left_anti")
        asked = todo.join(prompts.select("question_id", "prompt"), "question_id").repartition(tasks, "prompt_id")
        log.append(I.batch_infer(asked, "prompt", client_factory, settings).drop("prompt"))
    replies = log.read().filter(F.col("run") == log.run).groupBy("prompt_id").agg(F.max("response").alias("response"), F.lit(True).alias("called"))
    action = F.when(F.col("prompt").isNull(), "skipped").when(F.col("called"), "called").otherwise("kept")
    return prompts.join(replies, "prompt_id", "left").select("question_id", action.alias("action"), "response")


class CallLog:
    """Calls of a model with their replies, in a folder that grows while a job runs."""

    SCHEMA = "prompt_id string, question_id bigint, response string, status string, started_at double, ended_at double, error string, run string"

    def __init__(self, spark: SparkSession, path: str, run: str):
        self.spark, self.path, self.run = spark, path, run
        spark.createDataFrame([], self.SCHEMA).write.mode("append").parquet(path)

    def append(self, calls: DataFrame) -> None:
        calls.withColumn("run", F.lit(self.run)).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def answered(self) -> DataFrame:
        return self.read().filter("status = 'ok'").select("prompt_id").distinct()


def model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_calls")


def inference_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inference run: successful calls, min/max/mean duration and elapsed time."""
    return I.latency_stats(model_calls(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inference run: approximate median, 95th and 99th percentile of call durations."""
    return I.latency_percentiles(model_calls(spark, data_dir))


def model_call_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: attempts, successes, latest outcome and tokens produced."""
    return I.retry_summary(model_calls(spark, data_dir))


def model_call_concurrency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inference run: peak calls in flight and the busiest worker."""
    calls = model_calls(spark, data_dir)
    return I.in_flight_peak(calls).join(I.busiest_worker(calls), "run_id").select(
        "run_id", "peak_in_flight", "busiest_worker", "worker_calls")
