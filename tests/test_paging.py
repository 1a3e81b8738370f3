"""Stored results: ordinals, stable pages, tokens and page export."""

import pytest
from pyspark.sql import functions as F

from veilstream.operators import paging as PG
from veilstream.plans import names as NM


def test_pages_cover_result_once(spark, sf001, tmp_path):
    store = PG.ResultStore(spark, str(tmp_path / "store"))
    rid = store.materialize(NM.name_totals(spark, sf001), NM.name_total_order(), partitions=7)
    assert store.state(rid) == "done"
    n = store.size(rid)
    seen, token = [], None
    while True:
        page, token = PG.read_page(store, rid, 97, token)
        seen += [r.ordinal for r in page.collect()]
        if token is None:
            break
    assert seen == list(range(1, n + 1))
    rows = store.rows(rid).orderBy("ordinal").collect()
    keys = [(-r.total_people, r.name) for r in rows]
    assert keys == sorted(keys)


def test_foreign_token_rejected(spark, sf001, tmp_path):
    store = PG.ResultStore(spark, str(tmp_path / "store"))
    a = store.materialize(NM.name_totals(spark, sf001), NM.name_total_order())
    b = store.materialize(NM.name_totals(spark, sf001), NM.name_total_order())
    _, tok = PG.read_page(store, a, 10)
    with pytest.raises(ValueError):
        PG.read_page(store, b, 10, tok)


@pytest.mark.parametrize("n", [0, 10, 20, 25])
def test_exact_multiple_and_empty(spark, tmp_path, n):
    store = PG.ResultStore(spark, str(tmp_path / f"s{n}"))
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 3).alias("v"))
    rid = store.materialize(df, [F.col("v").desc(), F.col("k")], partitions=4)
    pages = PG.export_pages(store, rid, str(tmp_path / f"p{n}"), page_size=10) if n else None
    if n:
        got = pages.groupBy("page").count().orderBy("page").collect()
        assert [r["count"] for r in got] == [10] * (n // 10) + ([n % 10] if n % 10 else [])
    tokens, token, count = 0, None, 0
    while True:
        page, token = PG.read_page(store, rid, 10, token)
        count += page.count()
        if token is None:
            break
        tokens += 1
    assert count == n and tokens == max(0, -(-n // 10) - 1)


def test_page_larger_than_result_and_repeatable_reads(spark, sf001, tmp_path):
    store = PG.ResultStore(spark, str(tmp_path / "store"))
    rid = store.materialize(NM.name_totals(spark, sf001), NM.name_total_order())
    n = store.size(rid)
    page, token = PG.read_page(store, rid, n + 5)
    assert token is None and page.count() == n
    first = [r.name for r in PG.read_page(store, rid, 10)[0].collect()]
    again = [r.name for r in PG.read_page(store, rid, 10)[0].collect()]
    assert first == again
