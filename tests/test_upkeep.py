"""As-of joins, cache lifetimes and the upkeep of stored tables, against plain versions on small made-up rows."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from veilstream.operators.asof import cache_hits, latest_before
from veilstream.plans import enrichment as EN
from veilstream.plans import upkeep as U
from veilstream.plans.lookups import lookup_version
from veilstream.session import keep_table
from veilstream.storage import TableSet

START = dt.datetime(2024, 3, 1)


def test_latest_click_of_a_busy_user(spark):
    rng = random.Random(1)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(0, 600, 5))  # many equal times
    users = ["busy"] * 5 + ["a", "b", "c"]
    rows = [(i, rng.choice(users), at()) for i in range(300)]
    facts = [(1000 + i, rng.choice(users), at(), f"c{i}") for i in range(120)]
    got = latest_before(spark.createDataFrame(rows, "id long, user string, t timestamp"),
                        spark.createDataFrame(facts, "id long, user string, t timestamp, campaign string"), "user", "t", "id")
    best = lambda user, t: max(((f[2], f[0]) for f in facts if f[1] == user and f[2] < t), default=(None, None))[1]
    assert sorted((r.id, r.fact and r.fact.id) for r in got.collect()) == [(i, best(user, t)) for i, user, t in rows]


def test_cache_hits_match_a_simulation(spark):
    rng = random.Random(2)
    names = ["often"] * 30 + [f"n{i}" for i in range(12)]
    lookups = [(rng.choice(names), START + dt.timedelta(minutes=rng.randrange(0, 3000, 3)), i) for i in range(900)]
    seeds = [(rng.choice(names), START + dt.timedelta(minutes=rng.randrange(-100, 3000))) for _ in range(12)]
    answered = {"often", *(f"n{i}" for i in range(7))}
    life, stored, expected = dt.timedelta(hours=4), {}, {}
    for name, t in seeds:
        stored.setdefault(name, []).append(t)
    for name, t, i in sorted(lookups, key=lambda x: x[1:]):
        expected[i] = any(t - life < s <= t for s in stored.get(name, []))
        if not expected[i] and name in answered:
            stored.setdefault(name, []).append(t)
    got = cache_hits(spark.createDataFrame(lookups, "name string, t timestamp, msg_id long"), spark.createDataFrame(seeds, "name string, stored_ts timestamp"),
                     spark.createDataFrame([(n,) for n in answered], "name string"), 4 * 3600, lambda df: keep_table(df, "hits"))
    assert {r.msg_id: r.hit for r in got.collect()} == expected and 0 < sum(expected.values()) < 900


def test_corrected_table_equals_new_enrichment(spark, odd, tmp_path):
    corrected = U.reenrich_after_lookup_change(spark, odd, str(tmp_path)).collect()
    tables = TableSet(spark, str(tmp_path))
    whole = EN.enrich_file_batch(spark, odd, int(tables.note("enriched")))
    now = tables.read("enriched")
    assert now.exceptAll(whole).isEmpty() and whole.exceptAll(now).isEmpty()
    assert corrected and {r.change for r in corrected} <= {"added", "removed", "changed"}
    assert all(r.old_user_name != r.new_user_name or r.change != "changed" for r in corrected)
    files = set(glob.glob(f"{tmp_path}/enriched/**/*.parquet", recursive=True))
    assert U.reenrich_after_lookup_change(spark, odd, str(tmp_path)).isEmpty()
    assert set(glob.glob(f"{tmp_path}/enriched/**/*.parquet", recursive=True)) == files


def test_only_parts_with_changed_users_are_written(spark, tmp_path):
    line = '{{"user_id":"{}","first_name":"{}"}}'  # made-up lookup lines
    lines = spark.createDataFrame([(v, START + dt.timedelta(days=v), i, line.format(i, "new" if v == 2 and i == 5 else "old"))
                                   for v in (1, 2) for i in range(200)], "snapshot_id long, written_ts timestamp, line_no long, line string")
    rows = spark.range(200).select(F.col("id").alias("msg_id"), F.lit(START).alias("publish_ts"), F.col("id").cast("string").alias("user_id"),
                                   F.lit("e").alias("event"), F.lit("{}").alias("payload"), F.lit(True).alias("matched"), F.lit("old").alias("first_name"),
                                   F.lit(None).cast("string").alias("last_name"), F.lit("old ").alias("user_name"))
    tables = TableSet(spark, str(tmp_path))
    tables.commit({"enriched": (rows, F.pmod(F.xxhash64("user_id"), F.lit(U.PARTS)), None)}, {"enriched": "1"})
    before = set(tables.read("enriched").inputFiles())
    assert [tuple(r) for r in U.correct_enriched(tables, lines, 2).collect()] == [(5, "5", "changed", "old ", "new ")]
    assert len(before - set(tables.read("enriched").inputFiles())) == 1
    assert tables.read("enriched").filter("first_name = 'new'").count() == 1 and tables.read("enriched").count() == 200


def test_departed_users_leave_all_tables(spark, odd, tmp_path, monkeypatch):
    before = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in ("messages", "user_profiles", "user_snapshots")}
    record = U.purge_departed_users(spark, odd, str(tmp_path)).collect()
    store = TableSet(spark, str(tmp_path))
    gone = {r.user_id for r in record}
    assert gone and not gone & {r.user_id for r in lookup_version(spark, odd).collect()}
    for name, count in (("messages", "message_rows"), ("user_profiles", "profile_rows"), ("user_snapshots", "lookup_lines")):
        assert before[name].count() - store.read(name).count() == sum(r[count] for r in record)
    assert not gone & {r.user_id for r in store.read("user_profiles").collect()}
    assert not any(f'"{user}"' in r.line for r in store.read("user_snapshots").collect() for user in gone)
    # A stop before the list of tables is written leaves all of them as they were.
    monkeypatch.setattr(type(store.lists), "replace", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.commit({"messages": (before["messages"], None, None)})
    assert store.read("messages").count() == before["messages"].count() - sum(r.message_rows for r in record)
    monkeypatch.undo()
    assert U.purge_departed_users(spark, odd, str(tmp_path)).isEmpty()
    assert store.read("deletions").count() == len(record)
