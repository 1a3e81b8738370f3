"""Texts that many messages share are encrypted once, and tokens don't depend on where they are made."""

import datetime as dt

from pyspark.sql import functions as F

from veilstream.functions import tokens as TK
from veilstream.plans import privacy as PP
from veilstream.sources.tables import MESSAGE_SCHEMA

PROFILES = "user_id string, first_name string, last_name string, updated_ts timestamp"


def test_messages_take_the_tokens_of_the_user_table(spark, tmp_path, monkeypatch):
    t = dt.datetime(2024, 3, 1)
    # Made-up messages: known and unknown users, a number as id, and a user id in a name message.
    rows = [(1, t, t, "sub-user-events", '{"user_id": "7", "event": "x"}'), (2, t, t, "sub-user-events", '{"user_id": "8"}'),
            (3, t, t, "sub-user-events", '{"user_id": 7}'), (4, t, t, "sub-name-events", '{"first_name": "7", "user_id": "7"}'),
            (5, t, t, "sub-user-events", '{"event": "x"}')]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/messages.parquet")
    spark.createDataFrame([("7", "A", None, t), ("7", "B", "C", t)], PROFILES).write.parquet(f"{tmp_path}/user_profiles.parquet")
    keys = TK.KeyRing.create(spark, f"{tmp_path}/key")
    seven, eight = spark.range(1).select(TK.token(F.lit("7"), keys), TK.token(F.lit("8"), keys)).first()
    made = []
    tokenize = PP.P.tokenize_fields
    monkeypatch.setattr(PP.P, "tokenize_fields", lambda df, *args, **more: made.append((df, more["made"])) or tokenize(df, *args, **more))
    got = {r.msg_id: r for r in PP.share_deidentified_events(spark, str(tmp_path), f"{tmp_path}/key", f"{tmp_path}/out").collect()}
    assert {i: (r.user_token, r.known, r.n_fields) for i, r in got.items()} == {
        1: (seven, True, 1), 2: (eight, False, 1), 3: (seven, True, 1), 4: (None, None, 2)}
    assert got[4].payload.count(seven) == 2
    (df, column), = made
    assert {r.msg_id: r[column["user_id"]] for r in df.collect()} == {1: seven, 2: None, 3: seven, 4: None}
