"""Batch model calls over a table, and statistics of model-call logs.

``batch_infer`` calls a model once per row inside ``mapInPandas``: each task builds one client and
a pool of at most ``concurrency`` threads, so concurrency is bounded per task and the total is
tasks x concurrency. Rows keep their id; a failure is recorded on its own row. Replies must be
stored once before further use, because a retried task or a second action repeats the calls.

The log statistics are plain aggregations after removing repeated log lines. The in-flight peak
is a sweep over start (+1) and end (-1) events done in two levels: a running sum inside small
time buckets, then bucket totals carried across buckets, so no run is ever sorted in one task.
"""

from __future__ import annotations

import dataclasses
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default system instruction given to the summarisation model.
SYSTEM_INSTRUCTION = """
You are a friendly and helpful assistant.
Ensure your answers are complete, unless the user requests a more concise approach.
When generating code, offer explanations for code segments as necessary and maintain good coding practices.
When presented with inquiries seeking information, provide answers that reflect a deep understanding of the field, guaranteeing their correctness.
For any non-english queries, respond in the same language as the prompt unless otherwise specified by the user.
For prompts involving reasoning, provide a clear explanation of each step in the reasoning process before presenting the final answer.
    """

# Harm categories whose threshold is set to block only high-probability harm.
HARM_CATEGORIES = ("HATE_SPEECH", "DANGEROUS_CONTENT", "SEXUALLY_EXPLICIT", "HARASSMENT")


@dataclasses.dataclass(frozen=True)
class ModelSettings:
    system_instruction: str = SYSTEM_INSTRUCTION
    max_output_tokens: int = 1200
    temperature: float = 0.0
    top_p: float = 0.0
    safety: tuple = tuple((c, "BLOCK_ONLY_HIGH") for c in HARM_CATEGORIES)
    concurrency: int = 8
    timeout_s: float = 60.0
    retries: int = 2


class ExtractiveSummarizer:
    """A local model: answers a summarisation prompt with the sentences that say most about its text.

    A sentence counts by the mean frequency, over the whole text, of its longer words.
    It needs no network and no weights, so batch jobs run anywhere; pass another client factory
    to use a hosted model.
    """

    _TAG = re.compile(r"<[^>]+>")
    _SENT = re.compile(r"(?<=[.!?])\s+")

    def __init__(self, settings: ModelSettings, sentences: int = 2):
        self.settings = settings
        self.sentences = sentences

    def generate(self, prompt: str) -> str:
        text = prompt.split(": ", 1)[1] if ": " in prompt else prompt
        text = " ".join(self._TAG.sub(" ", text).split())
        parts = list(dict.fromkeys(p for p in self._SENT.split(text) if p))
        terms = [[w for w in re.findall(r"\w+", p.lower()) if len(w) > 3] for p in parts]
        counts = Counter(w for t in terms for w in t)
        weight = [sum(counts[w] for w in t) / (len(t) + 3) for t in terms]
        best = sorted(range(len(parts)), key=lambda i: (-weight[i], i))[: self.sentences]
        reply = " ".join(parts[i] for i in sorted(best))
        words = reply.split()
        return " ".join(words[: self.settings.max_output_tokens])


RESULT_SCHEMA = T.StructType([
    T.StructField("response", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.DoubleType()),
    T.StructField("ended_at", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def _call(client, prompt, settings: ModelSettings):
    if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)):
        return (None, "skipped", None, None, None)
    last_error = None
    for _attempt in range(settings.retries + 1):
        started = time.time()
        try:
            reply = client.generate(prompt)
            return (reply, "ok", started, time.time(), None)
        except Exception as e:  # the failure is recorded on its row
            last_error = f"{type(e).__name__}: {e}"
            ended = time.time()
    return (None, "error", started, ended, last_error)


def batch_infer(df: DataFrame, prompt_col: str, client_factory: Callable[[ModelSettings], object] = ExtractiveSummarizer,
                settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Add ``response, status, started_at, ended_at, error`` by one model call per non-NULL prompt."""
    from veilstream.session import ship_package

    ship_package(df.sparkSession)
    out_schema = T.StructType(list(df.schema.fields) + list(RESULT_SCHEMA.fields))
    cols = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory(settings)
        with ThreadPoolExecutor(max_workers=max(1, settings.concurrency)) as pool:
            for pdf in batches:
                prompts = pdf[prompt_col].tolist()
                results = list(pool.map(lambda p: _call(client, p, settings), prompts))
                res = pd.DataFrame(results, columns=[f.name for f in RESULT_SCHEMA.fields])
                yield pd.concat([pdf[cols].reset_index(drop=True), res], axis=1)

    return df.mapInPandas(run, out_schema)


def counted_calls(calls: DataFrame) -> DataFrame:
    """Log lines once per call_id, with ``counted`` (ok and both times known) and ``duration``."""
    once = calls.dropDuplicates(["call_id"])
    counted = (F.col("status") == "ok") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    return once.withColumn("counted", counted).withColumn(
        "duration", F.when(counted, F.col("ended_at") - F.col("started_at")))


def latency_stats(calls: DataFrame) -> DataFrame:
    """Per run: counted calls, min/max/mean duration and elapsed time; zero calls give NULLs."""
    c = counted_calls(calls)
    return c.groupBy("run_id").agg(
        F.count_if("counted").alias("calls"),
        F.min("duration").alias("min_s"), F.max("duration").alias("max_s"), F.avg("duration").alias("mean_s"),
        (F.max(F.when(F.col("counted"), F.col("ended_at"))) - F.min(F.when(F.col("counted"), F.col("started_at"))))
        .alias("elapsed_s"))


def latency_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: exact count and approximate p50, p95, p99 of counted call durations."""
    c = counted_calls(calls)
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return (c.groupBy("run_id").agg(F.count_if("counted").alias("calls"), q.alias("q"))
            .select("run_id", "calls", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                    F.col("q")[2].alias("p99_s")))


def retry_summary(calls: DataFrame) -> DataFrame:
    """Per question: attempts, successful attempts, status of the latest call, tokens produced."""
    once = calls.dropDuplicates(["call_id"])
    return once.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "ok").alias("ok_attempts"),
        F.max_by("status", F.struct("started_at", "call_id")).alias("last_status"),
        F.coalesce(F.sum("out_tokens"), F.lit(0)).cast("bigint").alias("out_tokens"))


def in_flight_peak(calls: DataFrame, bucket_s: float = 1.0) -> DataFrame:
    """Per run: the most calls in flight at one instant, a call being in flight on [start, end)."""
    c = counted_calls(calls).filter(F.col("counted") & (F.col("duration") >= 0))
    events = c.select("run_id", F.explode(F.array(
        F.struct(F.col("started_at").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("ended_at").alias("t"), F.lit(-1).alias("d")))).alias("e")).select("run_id", "e.t", "e.d")
    events = events.withColumn("bucket", F.floor(F.col("t") / bucket_s))
    # Level 1: running sum inside each (run, bucket); ends sort before starts at the same instant.
    w1 = Window.partitionBy("run_id", "bucket").orderBy("t", "d").rowsBetween(Window.unboundedPreceding, 0)
    local = (events.withColumn("running", F.sum("d").over(w1))
             .groupBy("run_id", "bucket").agg(F.sum("d").alias("total"), F.max("running").alias("local_peak")))
    # Level 2: carry bucket totals across the run's buckets (one row per bucket).
    w2 = Window.partitionBy("run_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = local.withColumn("offset", F.coalesce(F.sum("total").over(w2), F.lit(0)))
    return carried.groupBy("run_id").agg(F.max(F.col("offset") + F.col("local_peak")).cast("bigint").alias("peak_in_flight"))


def busiest_worker(calls: DataFrame) -> DataFrame:
    """Per run: the worker with the most counted calls (ties by lowest worker) and its count."""
    c = counted_calls(calls).filter(F.col("counted") & (F.col("duration") >= 0))
    per = c.groupBy("run_id", "worker").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct(F.col("n"), (-F.col("worker")).alias("neg_worker")))
    return (per.groupBy("run_id").agg(best.alias("b"))
            .select("run_id", (-F.col("b.neg_worker")).cast("int").alias("busiest_worker"),
                    F.col("b.n").alias("worker_calls")))

