"""Stream jobs: equal to the batch logic, exactly once across stops, and holding messages until a
lookup exists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from veilstream.plans import enrichment as EN
from veilstream.sources.tables import MESSAGE_SCHEMA


def same(a, b):
    cols = a.columns
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def _landing(spark, tmp_path, rows):
    path = str(tmp_path / "landing")
    for chunk in rows:
        spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/messages.parquet")
    return path


def _made_up_messages():
    t = dt.datetime(2024, 3, 28, 12)
    s = dt.timedelta(seconds=1)
    # Made-up deliveries in three files; ids 2 and 5 are redelivered in a later file, 4 is broken JSON.
    return [
        [(1, t, t, "sub-user-events", '{"user_id": "100000000007", "event": "a"}'),
         (2, t, t + s, "sub-user-events", '{"user_id": "nobody", "event": "b"}')],
        [(2, t, t + 9 * s, "sub-user-events", '{"user_id": "nobody", "event": "b"}'),
         (3, t + s, t + 10 * s, "sub-user-events", '{"event": "c"}'),
         (4, t + s, t + 11 * s, "sub-user-events", '{"user_id": "1')],
        [(5, t + 2 * s, t + 12 * s, "sub-user-events", '{"user_id": "100000000007"}'),
         (5, t + 2 * s, t + 13 * s, "sub-user-events", '{"user_id": "100000000007"}'),
         (6, t + 3 * s, t + 14 * s, "sub-name-events", '{"first_name": "X"}')],
    ]


def test_warm_table_cache_fetches_nothing(spark, sf001):
    from veilstream.operators import enrich as E
    rows = EN.user_rows(EN.read_table(spark, sf001, "messages"))
    profiles = EN.read_table(spark, sf001, "user_profiles")
    clock = rows.agg(F.max("received_ts")).scalar()
    empty = spark.createDataFrame([], E.CACHE_SCHEMA)
    first, fetched = E.enrich_from_table_cached(rows, profiles, empty, clock)
    fetched = fetched.cache()
    second, fetched_again = E.enrich_from_table_cached(rows, profiles, fetched, clock)
    assert fetched.count() == rows.select("user_id").distinct().count()
    assert fetched_again.count() == 0
    cols = EN.TABLE_COLUMNS
    assert same(first.select(*cols), second.select(*cols))
    assert same(first.select(*cols), EN.table_rows(EN.read_table(spark, sf001, "messages"), profiles))
