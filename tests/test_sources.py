"""Lookup-file reading, key/value projection and per-key service calls."""

from pyspark.sql import functions as F

from veilstream.operators import enrich as E
from veilstream.sources import lookup_file as LF


def test_read_lookup_file_keeps_positions(spark, tmp_path):
    p = tmp_path / "users.ndjson"
    # A made-up lookup file without a final newline, with a blank line and a repeated user.
    p.write_text('{"user_id": "abc", "first_name": "Ottilia", "last_name": "Fenwold"}\n\n'
                 '{"user_id": "123", "first_name": "Ruvena", "last_name": "Tamsork"}\n'
                 '{"user_id": "abc", "first_name": "Odila", "last_name": "Fenwold"}', encoding="utf-8")
    lines = LF.read_lookup_file(spark, str(p), 1, "2024-03-02 06:00:00")
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4]
    rec = {r.user_id: r.first_name for r in LF.lookup_records(lines).collect()}
    assert rec == {"abc": "Odila", "123": "Ruvena"}
    kv = E.to_key_value(LF.lookup_records(lines), "user_id", ["first_name", "last_name"]).collect()
    assert {r.user_id: tuple(r.value) for r in kv}["123"] == ("Ruvena", "Tamsork")


def test_fetch_once_per_key_with_errors(spark):
    class FakeNameService:
        """A made-up in-process stand-in for the name-statistics service."""

        def get(self, name, timeout):
            if name == "Boom":
                raise TimeoutError("no reply")
            if name.islower():
                return 429, None
            return 200, '{"gender": "male", "probability": 1.0}'

    names = spark.createDataFrame([("Michael",), ("Michael",), ("Boom",), ("anna",)], "first_name string")
    out = {r.first_name: r for r in E.fetch_per_key(names, "first_name", FakeNameService, retries=1).collect()}
    assert set(out) == {"Michael", "Boom", "anna"}
    assert out["Michael"].status == 200 and out["Boom"].status is None and "no reply" in out["Boom"].error
    assert out["anna"].status == 429
    g, p = E.apply_fallback(F.lit(429), F.lit("male"), F.lit(1.0))
    r = spark.range(1).select(g.alias("g"), p.alias("p")).first()
    assert (r.g, r.p) == ("unknown", None)


def test_strict_enrichment_passes_or_names_a_user(spark):
    import pytest as _pytest
    # Made-up messages and lookup rows.
    msgs = spark.createDataFrame([(1, "a"), (2, "b")], "msg_id long, user_id string")
    full = spark.createDataFrame([("a", "Ann", None), ("b", None, "Berg")], "user_id string, first_name string, last_name string")
    ok = E.require_all_matched(E.enrich_from_lookup(msgs, full)).collect()
    assert all(r.matched for r in ok) and {r.user_name for r in ok} == {"Ann ", " Berg"}
    partial = full.filter("user_id = 'a'")
    with _pytest.raises(LookupError, match="'b'"):
        E.require_all_matched(E.enrich_from_lookup(msgs, partial))
