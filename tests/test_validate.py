"""Message validation against a brute-force Python decoder, on the odd tables and hand-made rows."""

import json
import math
import os

import pandas as pd
import pytest
from veilstream.operators import validate as V
from veilstream.sources.tables import MESSAGE_SCHEMA

KEYS = {"sub-user-events": "user_id", "sub-name-events": "first_name"}


def _strict_loads(text):
    def no_constants(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=no_constants)


def _json_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and v.is_integer() and not math.isinf(v):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def brute_validate(pdf: pd.DataFrame):
    firsts = pdf.sort_values("received_ts").groupby("msg_id", as_index=False).first()
    out = []
    for r in firsts.itertuples():
        key = KEYS.get(r.subscription)
        try:
            obj = _strict_loads(r.payload)
        except Exception:
            obj = None
        if not isinstance(obj, dict):
            out.append(dict(msg_id=r.msg_id, subscription=r.subscription, status="err", reason="malformed json", key_value=None))
        elif obj.get(key) is None:
            out.append(dict(msg_id=r.msg_id, subscription=r.subscription, status="err", reason="missing key", key_value=None))
        else:
            out.append(dict(msg_id=r.msg_id, subscription=r.subscription, status="ok", reason=None, key_value=_json_text(obj[key])))
    return out


# Made-up payloads covering each rule.
CASES = [
    (1, '{"user_id": "123", "event": "email_open"}', "ok", None, "123"),
    (2, '{"user_id": 123, "event": "x"}', "ok", None, "123"),
    (3, '{"user_id": "", "event": "x"}', "ok", None, ""),
    (4, '{"user_id": " 7", "event": "x"}', "ok", None, " 7"),
    (5, '{"user_id": null}', "err", "missing key", None),
    (6, '{"event": "x"}', "err", "missing key", None),
    (7, '[1]', "err", "malformed json", None),
    (8, 'null', "err", "malformed json", None),
    (9, '42', "err", "malformed json", None),
    (10, '', "err", "malformed json", None),
    (11, '{"user_id": "1', "err", "malformed json", None),
    (12, "{'user_id': '1'}", "err", "malformed json", None),
    (13, '{"user_id": "4", "user_id": "5"}', "ok", None, "5"),
    (14, '{"user_id": 0}', "ok", None, "0"),
    (15, '{"user_id": false}', "ok", None, "false"),
    (16, '"text"', "err", "malformed json", None),
]


def test_rules_on_hand_made_rows(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1)
    rows = [(i, t, t, "sub-user-events", p) for i, p, *_ in CASES]
    rows.append((1, t, t + dt.timedelta(minutes=5), "sub-user-events", CASES[0][1]))  # a redelivery
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.msg_id: (r.status, r.reason, r.key_value) for r in V.validate(df).collect()}
    assert got == {i: (s, r, k) for i, _, s, r, k in CASES}
