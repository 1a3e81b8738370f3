"""Quality rules for documents: plain measures, and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed word n-grams, one of trusted documents and one of the whole corpus,
say for each n-gram how much more a trusted document would hold it. The mean of that over a
document's distinct n-grams is its score. An n-gram that trusted documents clearly avoid can speak
against a long document by itself, so the lowest value counts too. Documents below a fixed quantile
of the trusted documents' own values in either are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.llm.tables import map_batches, store
from veilstream.llm.words import U64, Words, text_slices
from veilstream.session import ship_package

BUCKETS = 1 << 18
TRUSTED_DOCUMENTS = 50_000  # at most so many labelled documents, drawn by hash, make the target
PRIOR = 3.0  # expected occurrences that an n-gram needs to count for much
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _buckets(words: Words) -> list[np.ndarray]:
    """Per text, the distinct buckets of its words and word pairs."""
    pairs = words.grams(2)
    return [np.unique(np.concatenate([words.hash[a:b], pairs[a:max(a, b - 1)]]) & U64(BUCKETS - 1)).astype(np.int64)
            for a, b in zip(words.first[:-1], words.first[1:])]


def count_buckets(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents per bucket, in the corpus and among the rows marked ``trusted``.

    Tasks count into arrays of fixed size; what reaches the driver has a row per bucket at most.
    """
    ship_package(docs.sparkSession)

    def count(batches):
        corpus, trusted = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            marks = batch.column(1).to_pylist()
            for first, raw, offsets in text_slices(batch.column(0)):
                found = _buckets(Words(raw, offsets))
                corpus += np.bincount(np.concatenate(found), minlength=BUCKETS)
                good = [b for b, mark in zip(found, marks[first:]) if mark]
                if good:
                    trusted += np.bincount(np.concatenate(good), minlength=BUCKETS)
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(corpus[used]), pa.array(trusted[used])],
                                         ["bucket", "corpus", "trusted"])

    sums = (docs.select("text", "trusted").mapInArrow(count, "bucket long, corpus long, trusted long")
            .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    corpus, trusted = np.zeros((2, BUCKETS))
    corpus[sums["bucket"]], trusted[sums["bucket"]] = sums["corpus"], sums["trusted"]
    return corpus, trusted


def _measures(words: Words) -> list[np.ndarray]:
    raw, offsets = words.raw, words.offsets
    inside = np.zeros(len(raw) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    chars = np.cumsum(inside[:-1]).astype(bool) & ((raw & 0xC0) != 0x80)
    per_text = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    threes = words.grams(3)
    repeated = np.zeros(len(offsets) - 1, np.int64)
    twice = np.zeros(len(offsets) - 1, np.int64)
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b - a > 3:
            _, which, counts = np.unique(threes[a:b - 2], return_inverse=True, return_counts=True)
            again = np.flatnonzero(counts[which] > 1)
            covered = np.zeros(b - a, bool)
            for k in range(3):
                covered[again + k] = True
            repeated[i] = covered.sum()
        lines = [x for x in raw[offsets[i]:offsets[i + 1]].tobytes().split(b"\n") if x.strip(b" \t\n\v\f\r")]
        twice[i] = len(lines) - len(set(lines))
    return [np.diff(words.first), per_text(chars), per_text(_SYMBOL[raw]), twice, repeated]


def judge_documents(docs: DataFrame, trusted_ids: DataFrame, least_quantile: float = 0.005, min_words: int = 50,
                    max_repeat_pct: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``doc_id``, the measures, ``base_failed``, ``kept``, ``score`` and ``worst`` for every row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent of
    them in 3-word windows that the text holds twice. ``kept``: not failed, and neither the
    mean ratio ``score`` nor the lowest ratio ``worst`` is below the quantile ``least_quantile`` of
    trusted documents. ``trusted_ids`` has a column
    ``doc_id``; without trusted documents only the base rules apply. A null text counts as empty.
    A trusted document's own n-grams are left out when it is scored. Repeated rows get equal results.
    """
    spark = docs.sparkSession
    target = (trusted_ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)
              .withColumn("trusted", F.lit(True)))
    rows = (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .join(F.broadcast(target), "doc_id", "left").withColumn("trusted", F.col("trusted").isNotNull()))
    corpus, trusted = count_buckets(rows)
    expected = corpus * (trusted.sum() / max(corpus.sum(), 1))
    counts = spark.sparkContext.broadcast((trusted.astype(np.float32), expected.astype(np.float32)))

    def judge(batch: pa.RecordBatch):
        found, expect = counts.value
        ratio = np.log((found + PRIOR) / (expect + PRIOR))
        without = np.log((np.maximum(found - 1, 0) + PRIOR) / (expect + PRIOR))
        marks, measures, scores, worst = batch.column(2).to_pylist(), [], [], []
        for first, raw, offsets in text_slices(batch.column(1)):
            measures.append(_measures(Words(raw, offsets, lower=False)))
            for b, mark in zip(_buckets(Words(raw, offsets)), marks[first:]):
                values = (without if mark else ratio)[b]
                scores.append(values.sum() / max(len(b), 1))
                worst.append(values.min(initial=0))
        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*measures)] or [pa.array([], pa.int64())] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns, pa.array(scores, pa.float64()),
                                          pa.array(worst, pa.float64())], ["doc_id", "trusted", *MEASURES, "score", "worst"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, trusted boolean, {', '.join(f'{m} long' for m in MEASURES)}, score double, worst double"
    judged = store(map_batches(rows, judge, schema), "quality")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    least = judged.filter("trusted and not base_failed").agg(F.percentile("score", F.lit(least_quantile)),
                                                              F.percentile("worst", F.lit(least_quantile))).first()
    good = F.lit(True) if least[0] is None else (F.col("score") >= least[0]) & (F.col("worst") >= least[1])
    return judged.select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & good).alias("kept"), "score", "worst")
