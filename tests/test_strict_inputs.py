"""Inputs that are almost right: trailing text after JSON, numbers as keys, card numbers with a line end,
and lookup histories of many hundred versions."""

import datetime as dt

from pyspark.sql import functions as F

from veilstream.functions import ff3
from veilstream.operators import lookup as L
from veilstream.operators import validate as V
from veilstream.operators.inference import ExtractiveSummarizer, ModelSettings
from veilstream.sources import lookup_file as LF

DAY = dt.datetime(2024, 3, 1)


def test_only_one_whole_object_is_accepted(spark):
    # Made-up payloads.
    payloads = {'{"user_id":"1"}': "1", ' {"user_id": 1.50} ': "1.50", '{"user_id":1e3}': "1e3", '{"user_id":{"b":1,"a":2}}': '{"b":1,"a":2}',
                '{"us\\u0065r_id":1.50}': "1.50", '{"x":{"user_id":1.00},"user_id":1.0}': "1.0", '{"a":"\\\\","b":"\\"7","user_id":-0.10}': "-0.10",
                '{"user_id":7.0,"n":"' + "\\n" * 20_000 + '"}': "7.0",
                '{"user_id":"1"} x': None, '{"user_id":"1"}{"a":2}': None, '{"user_id":"1"},{"a":2}': None, '{"user_id":"1"}]': None,
                '{"user_id":"1"}],"x': None, "": None, '{"user_id":null}': None}
    rows = [(i, DAY, DAY, "sub-user-events", p) for i, p in enumerate(payloads)]
    got = V.validate(spark.createDataFrame(rows, "msg_id long, publish_ts timestamp, received_ts timestamp, subscription string, payload string"))
    assert {r.msg_id: r.key_value for r in got.collect()} == dict(enumerate(payloads.values()))


def test_lookup_ids_keep_their_spelling(spark):
    # Made-up lookup lines.
    lines = [(1, DAY, i, f'{{"user_id":{x},"first_name":2.0}}') for i, x in enumerate(("1.50", "1e3", '"7"'))]
    got = LF.lookup_records(spark.createDataFrame(lines, "snapshot_id long, written_ts timestamp, line_no long, line string"))
    assert sorted((r.user_id, r.first_name) for r in got.collect()) == [("1.50", "2.0"), ("1e3", "2.0"), ("7", "2.0")]


def test_a_line_end_is_no_digit(spark):
    rows = spark.createDataFrame([("4000123412341234",), ("4000123412341234\n",)], "card string")
    assert [r[0] for r in rows.select(ff3.valid_input(F.col("card"))).collect()] == [True, False]


def test_six_hundred_versions(spark):
    hours = [(DAY + dt.timedelta(hours=h), h) for h in range(600)]
    versions = spark.createDataFrame(hours, "written_ts timestamp, snapshot_id long")
    times = [DAY + dt.timedelta(minutes=m) for m in (-5, 0, 59, 60, 12345, 60 * 599, 99999)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r.snapshot_id for r in L.assign_version(rows, F.col("t"), versions).orderBy("t").collect()]
    assert got == [0, 0, 0, 1, 205, 599, 599]
    records = versions.select("snapshot_id", "written_ts", F.lit("u").alias("user_id"),
                              F.when(F.col("snapshot_id") < 300, "Abo").otherwise("Ebo").alias("first_name"), F.lit("X").alias("last_name"))
    assert [(r.from_snapshot, r.to_snapshot, r.change) for r in L.snapshot_changes(records, versions).collect()] == [(299, 300, "changed")]
    history = L.lookup_history(records, versions).orderBy("valid_from").collect()
    assert [(r.first_name, r.valid_from, r.valid_to) for r in history] == [("Abo", DAY, hours[300][0]), ("Ebo", hours[300][0], None)]


def test_summary_reads_the_whole_text():
    text = "Hello there. I am new. " + "Filler words come first. " * 2 + "The parser fails. Why does the parser reject parser output?"
    assert "parser output" in ExtractiveSummarizer(ModelSettings()).generate("Sum up: " + text)
