"""Sketches, sampling and model-call statistics against exact answers."""

import os

import pandas as pd
from pyspark.sql import functions as F

from veilstream.operators import inference as I
from veilstream.operators import sketches as S
from veilstream.plans import inference as IN


def test_heavy_hitters_exact_band(spark):
    # Made-up skewed keys: one key holds a third of all rows.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 97 == 1, F.lit("warm"))
        .otherwise((F.col("id") % 5000).cast("string")).alias("user_id")).repartition(8)
    got = {r.user_id: r.approx_messages for r in S.heavy_hitters(df, "user_id", 0.01).collect()}
    exact = {r.user_id: r["count"] for r in df.groupBy("user_id").count().collect()}
    n = sum(exact.values())
    must = {k for k, v in exact.items() if v >= 0.01 * n}
    may = {k for k, v in exact.items() if v >= 0.005 * n}
    assert must <= set(got) <= may
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_percentiles_in_rank_band(spark, sf001):
    calls = pd.read_parquet(os.path.join(sf001, "model_calls.parquet")).drop_duplicates("call_id")
    ok = calls[(calls.status == "ok") & calls.started_at.notna() & calls.ended_at.notna()]
    for r in IN.approx_latency_percentiles(spark, sf001).collect():
        d = sorted((ok[ok.run_id == r.run_id].ended_at - ok[ok.run_id == r.run_id].started_at).tolist())
        assert r.calls == len(d)
        for q, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            target = -(-q * len(d) // 1)
            ranks = [i + 1 for i, x in enumerate(d) if x == v]
            assert any(abs(k - target) <= 0.01 * len(d) + 1e-9 for k in ranks)


def test_batch_calls_record_errors_per_row(spark):
    class Flaky:
        def __init__(self, settings):
            pass

        def generate(self, prompt):
            if "boom" in prompt:
                raise RuntimeError("service unavailable")
            return prompt.upper()

    # Made-up prompts; one fails every time, one is NULL.
    df = spark.createDataFrame([(1, "ok one"), (2, "boom"), (3, None)], "id long, prompt string")
    out = {r.id: r for r in I.batch_infer(df, "prompt", Flaky, I.ModelSettings(retries=1)).collect()}
    assert out[1].status == "ok" and out[1].response == "OK ONE" and out[1].ended_at >= out[1].started_at
    assert out[2].status == "error" and out[2].response is None and "unavailable" in out[2].error
    assert out[3].status == "skipped" and out[3].started_at is None


def test_summaries_one_row_per_question(spark, sf001):
    out = IN.batch_summarize_questions(spark, sf001)
    q = IN.questions(spark, sf001)
    assert out.count() == q.count() == out.select("question_id").distinct().count()
    nulls = q.filter(F.col("body").isNull()).count()
    assert out.filter(F.col("status") == "skipped").count() == nulls
