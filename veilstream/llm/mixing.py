"""Mixing sources to target weights by Pfair scheduling.

Each source's rows are dealt into blocks. A source of weight ``w`` ought to have received ``w * t``
of the first ``t`` blocks, so its block ``j`` may not come before ``j / w`` and must have come by
``(j + 1) / w``. Serving the released block with the earliest deadline in every slot keeps each
source within one block of its due share at all times. With weights as whole numbers of slots the
schedule repeats, so one period of it places any number of blocks.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilstream.operators.paging import add_ordinals
from veilstream.session import run_dir


def slots_of(weights: list[float], period: int) -> list[int]:
    """Whole slots per period, at least one each, that sum up to ``period``; largest remainders win."""
    total = sum(weights)
    spare = period - len(weights)
    due = [w / total * spare for w in weights]
    slots = [int(d) for d in due]
    by_rest = sorted(range(len(due)), key=lambda i: (slots[i] - due[i], i))
    for i in by_rest[:spare - sum(slots)]:
        slots[i] += 1
    return [s + 1 for s in slots]


def schedule(slots: list[int]) -> list[tuple[int, int]]:
    """One period: for every slot the source and the number of its block."""
    period = sum(slots)
    release = lambda i, j: j * period // slots[i]
    deadline = lambda i, j: -(-(j + 1) * period // slots[i])
    coming = [(0, i, 0) for i in range(len(slots))]
    ready: list[tuple[int, int, int]] = []
    out = []
    for now in range(period):
        while coming and coming[0][0] <= now:
            _, i, j = heapq.heappop(coming)
            heapq.heappush(ready, (deadline(i, j), i, j))
        _, i, j = heapq.heappop(ready)
        out.append((i, j))
        if j + 1 < slots[i]:
            heapq.heappush(coming, (release(i, j + 1), i, j + 1))
    return out


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16, period: int = 1000,
                flatten: float = 0.5, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Order all rows so that every stretch of the order holds the sources by their target weights.

    Returns ``doc_id, source, weight, block, position`` for every row: its source's share of the
    slots, the number of its block within the source and its place in the mix, from 0 without gaps.
    Without ``weights``, a source weighs its row count to the power ``flatten``; sources that
    ``weights`` leaves out weigh as its smallest. Up to the end of the first source to run out, each
    source deviates by less than one block; its slots then fall to the others in their proportions,
    and no row is lost or repeated. Rows of a source come in an order drawn by hash. A null source
    is a source of its own; null ids and repeated rows are placed like others; no rows give no rows.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"))
    # One entry per source; the target weights are a list of the same length.
    sizes = rows.groupBy("source").count().collect()
    sizes = sorted(((r["source"], r["count"]) for r in sizes), key=lambda s: (s[0] is not None, str(s[0])))
    least = min(weights.values()) if weights else 0
    target = [(weights or {}).get(s, least) if weights else n ** flatten for s, n in sizes]
    period = max(period, 4 * len(sizes))
    slots = slots_of(target, period) if sizes else []

    starts, total = [], 0
    for (source, n), k in zip(sizes, slots):
        starts.append({"source": source, "start": total, "slots": k})
        total += n
    plan = [{"source": sizes[i][0], "turn": j, "slot": t} for t, (i, j) in enumerate(schedule(slots))]
    one = docs.sparkSession.range(1)
    table = lambda entries, schema: one.select(F.inline(F.from_json(F.lit(json.dumps(entries)), f"array<struct<{schema}>>")))
    starts = table(starts, "source string, start long, slots long").withColumnRenamed("source", "_source")
    plan = table(plan, "source string, turn long, slot long").withColumnRenamed("source", "_planned")

    work = run_dir(docs.sparkSession, "mixing")
    drawn = rows.withColumn("_draw", F.xxhash64("doc_id", F.lit(1)))
    numbered = add_ordinals(drawn, [F.col("source").asc_nulls_first(), F.col("_draw"), F.col("doc_id")], f"{work}/sources")
    text_source = F.col("source").cast("string")
    at = F.col("ordinal") - 1 - F.col("start")
    blocks = (numbered.join(F.broadcast(starts), text_source.eqNullSafe(F.col("_source")))
              .withColumn("block", F.floor(at / block_rows)).withColumn("_row", at % block_rows)
              .withColumn("_turn", F.col("block") % F.col("slots")))
    placed = (blocks.join(F.broadcast(plan), text_source.eqNullSafe(F.col("_planned")) & (F.col("_turn") == F.col("turn")))
              .withColumn("_slot", F.floor(F.col("block") / F.col("slots")) * period + F.col("slot"))
              .select("doc_id", "source", (F.col("slots") / period).alias("weight"), "block", "_slot", "_row"))
    return (add_ordinals(placed, [F.col("_slot"), F.col("_row")], f"{work}/mix")
            .select("doc_id", "source", "weight", "block", (F.col("ordinal") - 1).alias("position")))
